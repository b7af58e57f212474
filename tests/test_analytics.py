"""Analyses checked against exact answers computed another way."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cdmflow import jobs
from cdmflow.operators import analytics, closure
from compare import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_closure_equals_stored_ancestor_table(spark, small_dir):
    derived = jobs.concept_ancestor_closure(spark, small_dir)
    stored = spark.read.parquet(f"{small_dir}/concept_ancestor.parquet")
    assert derived.count() == stored.count()
    assert derived.exceptAll(stored.select(*derived.columns)).count() == 0


def test_closure_on_a_small_hierarchy(spark):
    # c3 -> c2 -> c1 and c3 -> c1 directly: shortest 1, longest 2.
    rel = spark.createDataFrame(
        [(3, 2, "Is a", None), (2, 1, "Is a", None), (3, 1, "Is a", None), (4, 1, "Is a", "D")],
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, invalid_reason string")
    concept = spark.createDataFrame([(1, "S", None), (2, "S", None), (3, None, None)],
                                    "concept_id bigint, standard_concept string, invalid_reason string")
    rows = {tuple(r) for r in closure.concept_ancestor_closure(concept, rel).collect()}
    assert rows == {(2, 3, 1, 1), (1, 2, 1, 1), (1, 3, 1, 2), (1, 1, 0, 0), (2, 2, 0, 0)}


def test_closure_rejects_cycles(spark):
    rel = spark.createDataFrame([(1, 2, "Is a", None), (2, 1, "Is a", None)],
                                "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, invalid_reason string")
    concept = spark.createDataFrame([(1, "S", None)], "concept_id bigint, standard_concept string, invalid_reason string")
    with pytest.raises(closure.CyclicHierarchy):
        closure.concept_ancestor_closure(concept, rel)


def test_approx_persons_within_error(spark, small_dir):
    co = jobs.condition_occurrence(spark, small_dir)
    exact = {r[0]: r[1] for r in co.groupBy("condition_concept_id").agg(F.countDistinct("person_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_persons_by_concept(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for concept, n in exact.items():
        if n < 50:
            assert abs(approx[concept] - n) <= 2
        else:
            assert abs(approx[concept] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    m = jobs.measurement(spark, small_dir).filter(F.col("value_as_number").isNotNull())
    values = {}
    for r in m.select("measurement_concept_id", "unit_concept_id", "value_as_number").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    out = jobs.approx_measurement_quantiles(spark, small_dir).collect()
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[(r["measurement_concept_id"], r["unit_concept_id"])])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_readmissions_on_small_stays(spark):
    visits = spark.createDataFrame(
        [(1, 10, 9201, "2020-01-01", "2020-01-05"), (2, 10, 9201, "2020-01-05", "2020-01-06"),
         (3, 10, 9201, "2020-01-20", "2020-01-21"), (4, 10, 9201, "2020-03-01", "2020-03-02"),
         (4, 10, 9201, "2020-03-01", "2020-03-02"), (5, 11, 9202, "2020-01-07", "2020-01-07")],
        "visit_occurrence_id long, person_id long, visit_concept_id int, visit_start_date string, "
        "visit_end_date string").select(
        "visit_occurrence_id", "person_id", "visit_concept_id",
        F.to_date("visit_start_date").alias("visit_start_date"), F.to_date("visit_end_date").alias("visit_end_date"))
    got = {r["visit_occurrence_id"]: r["days_to_readmission"]
           for r in analytics.inpatient_readmissions(visits).collect()}
    # Visit 2 starts on visit 1's discharge day: 0 days does not count.
    assert got == {1: 15, 2: 14, 3: None, 4: None}


def test_patient_summary_counts(spark, small_dir, con):
    ours = {r["person_id"]: r for r in jobs.patient_summary(spark, small_dir).collect()}
    visits = jobs.visit_occurrence(spark, small_dir)
    expected = {r[0]: r[1] for r in visits.groupBy("person_id").count().collect()}
    assert len(ours) == jobs.person(spark, small_dir).count()
    for pid, row in ours.items():
        assert row["visits"] == expected.get(pid, 0)
