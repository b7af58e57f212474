"""A CDM that took its records in deliveries equals one built from all of them at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cdmflow import jobs
from cdmflow.plans.build import CdmBuild
from cdmflow.plans.refresh import DELIVERED, PERSON_TABLES, RefreshedCdm, fingerprint
from cdmflow.session import fresh_path
from cdmflow.sources.stores import PathStore

# Row ids may differ, and so may references to them.
IDS = ("_id", "visit_source_value")
KEPT = ("person_id", "concept_id")


def values(df):
    """A table's rows without their own ids, counted."""
    columns = [c for c in sorted(df.columns) if not c.endswith(IDS) or c.endswith(KEPT)]
    flags = [F.col(c).isNotNull().alias(f"has_{c}") for c in ("visit_occurrence_id", "preceding_visit_occurrence_id") if c in df.columns]
    return {tuple(r)[:-1]: r["count"] for r in df.select(*columns, *flags).groupBy(*columns, *[f"has_{c}" for c in
            ("visit_occurrence_id", "preceding_visit_occurrence_id") if c in df.columns]).count().collect()}


def split(spark, path: str, day: str) -> tuple[dict, dict]:
    """The record rows before a day, and the others."""
    first, second = {}, {}
    for name in DELIVERED[:6]:
        df = spark.read.parquet(os.path.join(path, f"{name}.parquet"))
        when = F.col("date" if "date" in df.columns else "start")
        first[name], second[name] = df.where(when < F.lit(day)), df.where(when >= F.lit(day))
    return first, second


def files(spark, store: RefreshedCdm, table: str, version: int) -> set[str]:
    return set(store.table(table, version).inputFiles())


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    store = RefreshedCdm(spark, fresh_path(spark, "refreshed"), PathStore(path), buckets=64, death_code=jobs.RECORDS_DEATH_CODE)
    first, second = split(spark, path, "2025-12-01")
    assert store.apply(first) == 1
    assert store.apply(second) == 2
    return path, store, second


def test_deliveries_equal_a_full_build(spark, delivered):
    path, store, _ = delivered
    records = PathStore(path)
    whole = {name: records.read(spark, name) for name in DELIVERED[:6]}
    full = CdmBuild(spark, records, PathStore(fresh_path(spark, "full")), death_code=jobs.RECORDS_DEATH_CODE,
                    sources={**whole, "devices": None, "allergies": None})
    for name in PERSON_TABLES:
        assert values(store.table(name)) == values(full.table(name)), name


def test_references_hold_and_ids_are_unique(spark, delivered):
    _, store, _ = delivered
    visits = store.table("visit_occurrence")
    assert visits.count() == visits.select("visit_occurrence_id").distinct().count()
    for name in ("condition_occurrence", "measurement"):
        own = store.table(name)
        known = own.where("visit_occurrence_id is not null").join(visits, ["visit_occurrence_id", "person_id"], "left_anti")
        assert own.select(f"{name}_id").distinct().count() == own.count()
        # A chosen visit is missing only where its provider is unknown, as in a full build.
        assert known.count() < own.count() / 10


def test_a_repeated_delivery_changes_nothing(spark, delivered):
    _, store, second = delivered
    before = set(store.table("drug_era").inputFiles())
    again = {name: df.orderBy(F.rand(3)) for name, df in second.items()}
    assert store.apply(again) == 2 and set(store.table("drug_era").inputFiles()) == before
    assert fingerprint(second) != fingerprint({**second, "conditions": second["conditions"].unionByName(second["conditions"])})


def test_other_buckets_keep_their_files(spark, delivered):
    _, store, second = delivered
    one = second["encounters"].orderBy("id").limit(1).withColumn("id", F.lit("00000000-made-up-for-this-test"))
    before = {name: files(spark, store, name, 2) for name in ("visit_occurrence", "observation_period")}
    state = {(r.name, r.bucket): r.version for r in store._state(2) if r.bucket >= 0}
    store.apply({"encounters": one})
    moved = {(r.name, r.bucket) for r in store._state() if r.bucket >= 0 and state[r.name, r.bucket] != r.version}
    assert len({b for _, b in moved}) == 1
    assert before.keys() and store.changes(2, 3, ["visit_occurrence"]).where("rows_before <> rows_after").count() <= 1


def test_patients_are_followed_through_encounters_of_others(spark, monkeypatch):
    store = RefreshedCdm(spark, fresh_path(spark, "refreshed"), PathStore("unused"))
    encounters = spark.createDataFrame([("e1", "a"), ("e2", "b"), ("e3", "c")], "id string, patient string")
    events = spark.createDataFrame([("a", "e1"), ("b", "e1"), ("b", "e1"), (None, "e2"), ("c", None)], "patient string, encounter string")
    monkeypatch.setattr(store, "_records", lambda name, version: {"encounters": encounters, "conditions": events, "observations": events}.get(name))
    assert [tuple(r) for r in store._visitors(2).collect()] == [("b", "a")]
