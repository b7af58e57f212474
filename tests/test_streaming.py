"""Encounter counts that are kept up to date batch by batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cdmflow.streaming.encounter_counts import read_counts, upsert_days

COLUMNS = "encounterclass string, start_day date, patient string, encounters long"


def test_counts_of_many_days_take_a_folder_a_month_and_late_rows_update_them(spark):
    root = tempfile.mkdtemp(prefix="cdmflow-test-counts-")
    pairs, days = f"{root}/pairs", f"{root}/days"
    first = dt.date(2020, 1, 1)
    apply = upsert_days(pairs, days)
    apply(spark.createDataFrame([("wellness", first + dt.timedelta(i), "p1", 1) for i in range(366)] + [("wellness", None, "p1", 4)],
                                COLUMNS), 0)
    late = spark.createDataFrame([("wellness", first, "p1", 3), ("wellness", first, None, 2), ("wellness", None, "p2", 1)], COLUMNS)
    for _ in range(2):
        apply(late, 1)
    for path in (pairs, days):
        assert len([name for name in os.listdir(path) if name.startswith("start_month=")]) == 13
    found = {r.start_day: (r.encounters, r.patients) for r in read_counts(spark, days).collect()}
    assert len(found) == 367
    assert found[first] == (5, 1)
    assert found[first + dt.timedelta(1)] == (1, 1)
    assert found[None] == (5, 2)
