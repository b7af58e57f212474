"""Checks, profiles, the model and the device branch against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmflow import jobs
from cdmflow.operators import facts, model, profile, quality, visits
from compare import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_constraint_counts_match_direct_counts(spark, small_dir):
    report = {(r.table_name, r.rule, r.column_name): r for r in jobs.validate_constraints(spark, small_dir).collect()}
    person = jobs.person(spark, small_dir)
    assert report[("person", "not_null", "gender_concept_id")].violations == \
        person.filter(F.col("gender_concept_id").isNull()).count()
    visits = jobs.visit_occurrence(spark, small_dir)
    assert report[("visit_occurrence", "unique", "visit_occurrence_id")].violations == \
        visits.count() - visits.select("visit_occurrence_id").distinct().count()
    conditions = jobs.condition_occurrence(spark, small_dir)
    inverted = conditions.filter(F.col("condition_end_date") < F.col("condition_start_date")).count()
    row = report[("condition_occurrence", "start_before_end", "condition_start_date")]
    assert row.violations == inverted and row.passed == (inverted == 0)
    # Tables with no rows still report their rules.
    assert ("device_exposure", "unique", "device_exposure_id") in report


def test_link_counts_match_direct_counts(spark, small_dir):
    links = {(r.table_name, r.column_name): r for r in jobs.validate_links(spark, small_dir).collect()}
    drugs = jobs.drug_exposure(spark, small_dir)
    providers = jobs.provider(spark, small_dir).select("provider_id")
    orphan = drugs.filter(F.col("provider_id").isNotNull()).join(providers, "provider_id", "left_anti").count()
    assert links[("drug_exposure", "provider_id")].orphan_rows == orphan
    assert links[("drug_exposure", "provider_id")].checked_rows == drugs.filter(F.col("provider_id").isNotNull()).count()
    concepts = spark.read.parquet(f"{small_dir}/concept.parquet").select(F.col("concept_id").alias("c"))
    measured = jobs.measurement(spark, small_dir)
    unknown = (measured.filter(F.col("unit_concept_id") != 0)
               .join(concepts, F.col("unit_concept_id") == F.col("c"), "left_anti").count())
    assert links[("measurement", "unit_concept_id")].orphan_rows == unknown


def _percentile(values, q):
    ordered = sorted(values)
    return ordered[math.ceil(q * len(ordered)) - 1]


def test_exact_distribution_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made-up values: one large stratum, small ones, repeats and a NULL value.
    rows = [("big", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("small", 1.0), ("small", 2.0), ("small", 2.0), ("one", 7.5), ("one", None)]
    df = spark.createDataFrame(rows, "s string, v double")
    got = {r.s: r for r in profile.exact_distribution(df, ["s"], "v").collect()}
    for stratum in ("big", "small", "one"):
        values = [v for s, v in rows if s == stratum and v is not None]
        r = got[stratum]
        assert r.count_value == len(values)
        assert r.min_value == min(values) and r.max_value == max(values)
        assert r.avg_value == pytest.approx(np.mean(values))
        if len(values) > 1:
            assert r.stdev_value == pytest.approx(np.std(values, ddof=1))
        else:
            assert r.stdev_value is None
        for name, q in profile.PERCENTILES.items():
            assert getattr(r, name) == _percentile(values, q)


def test_warnings_only_list_failed_rules(spark, small_dir):
    warnings = jobs.data_quality_warnings(spark, small_dir).collect()
    assert all(w.record_count > 0 for w in warnings)
    by_rule = {w.rule_id: w.record_count for w in warnings if w.rule_id < 100}
    missing_gender = jobs.person(spark, small_dir).filter(F.col("gender_concept_id").isNull()).count()
    assert by_rule.get(1, 0) == missing_gender


def test_visits_soon_after_death_raise_a_warning(spark):
    died = dt.date(2020, 5, 1)
    visits = spark.createDataFrame([(1, died + dt.timedelta(days=n), died + dt.timedelta(days=n)) for n in (-1, 0, 1, 60, 61)],
                                   "person_id long, visit_start_date date, visit_end_date date")
    tables = (spark.createDataFrame([(1, 1950, 8507)], "person_id long, year_of_birth int, gender_concept_id int"),
              spark.createDataFrame([], "person_id long, observation_period_start_date date, observation_period_end_date date"),
              visits, spark.createDataFrame([(1, died)], "person_id long, death_date date"),
              spark.createDataFrame([], "person_id long, value_as_number double"),
              spark.createDataFrame([], "table_name string, column_name string, rule string, violations long, passed boolean"),
              spark.createDataFrame([], "table_name string, column_name string, referenced_table string, orphan_rows long"))
    for options, expected in (({}, 3), ({"days_after_death": 60}, 1)):
        found = quality.data_quality_warnings(*tables, **options).collect()
        assert [(w.rule_id, w.record_count) for w in found] == [(6, expected)]


def test_mortality_model_learns_a_planted_signal(spark):
    # Made-up persons: everyone born before 1940 dies within a year of their last visit.
    rnd = random.Random(9)
    persons, visits, deaths = [], [], []
    vid = 0
    for pid in range(1, 601):
        born = rnd.randint(1925, 1995)
        persons.append((pid, born, 8507 if pid % 2 else 8532))
        for k in range(4):
            vid += 1
            day = dt.date(2010 + k, 3, 1) + dt.timedelta(days=rnd.randint(0, 200))
            visits.append((vid, pid, 9202, day, day))
        if born < 1940:
            deaths.append((pid, dt.date(2013, 12, 1) + dt.timedelta(days=rnd.randint(0, 60))))
    vid += 1
    visits.append((vid, 1, 9202, dt.date(2016, 1, 1), dt.date(2016, 1, 1)))
    person = spark.createDataFrame(persons, "person_id long, year_of_birth int, gender_concept_id int")
    visit = spark.createDataFrame(visits, "visit_occurrence_id long, person_id long, visit_concept_id int, "
                                          "visit_start_date date, visit_end_date date")
    death = spark.createDataFrame(deaths, "person_id long, death_date date")
    conditions = spark.createDataFrame([], "person_id long, condition_concept_id long, condition_start_date date")
    drugs = spark.createDataFrame([], "person_id long, drug_exposure_start_date date")
    scores, auc = model.death_risk_model(person, visit, conditions, drugs, death)
    assert scores.count() == 600
    splits = {r.split: r["count"] for r in scores.groupBy("split").count().collect()}
    assert 0.1 < splits["test"] / 600 < 0.3
    assert auc is not None and auc > 0.9


def test_device_branch_maps_device_records(spark):
    std = spark.createDataFrame(
        [("D1", 1, "SNOMED", "Device", 50, "SNOMED", "Device", None, "S")],
        "source_code string, source_concept_id long, source_vocabulary_id string, source_domain_id string, "
        "target_concept_id long, target_vocabulary_id string, target_domain_id string, "
        "target_invalid_reason string, target_standard_concept string")
    src = spark.createDataFrame([("D1", 1, "SNOMED", "Device")],
                                "source_code string, source_concept_id long, source_vocabulary_id string, "
                                "source_domain_id string")
    person = spark.createDataFrame([("p1", 7)], "person_source_value string, person_id long")
    context = spark.createDataFrame([("e1", "p1", 2, 11, 3)], "encounter_id string, encounter_patient string, "
                                    "encounter_copies long, visit_occurrence_id_new long, provider_id long")
    # Made-up device records: one mapped code (its encounter row exists twice), one unknown code.
    devices = spark.createDataFrame(
        [("p1", "e1", "D1", dt.datetime(2020, 1, 1, 8), None, "U-1"),
         ("p1", "e1", "XX", dt.datetime(2020, 1, 2, 8), None, "U-2")], facts.DEVICE_SOURCE_COLUMNS)
    rows = facts.device_exposure(devices, std, src, person, context).collect()
    assert len(rows) == 2
    assert {(r.device_concept_id, r.unique_device_id, r.visit_occurrence_id, r.provider_id) for r in rows} == \
        {(50, "U-1", 11, 3)}
    assert sorted(r.device_exposure_id for r in rows) == [1, 2]


def test_context_tells_patients_by_person_ids(spark):
    person = spark.createDataFrame([("p1", 7), ("p1", 8), ("p2", 9)], "person_source_value string, person_id long")
    encounters = spark.createDataFrame([("e1", "p1", "d"), ("e1", "p1", "d"), ("e2", "unknown", "d")], "id string, patient string, provider string")
    final = spark.createDataFrame([("e1", 11), ("e2", 12)], "encounter_id string, visit_occurrence_id_new long")
    provider = spark.createDataFrame([("d", 3)], "provider_source_value string, provider_id long")
    events = spark.createDataFrame([("p1", "e1"), ("p2", "e1"), ("p2", "e2"), ("p1", None), ("unknown", "e2")], "patient string, encounter string")

    def attached(*people):
        context = visits.encounter_context(encounters, final, provider, *people)
        return sorted(map(repr, facts.attach_context(events, person, context).select(
            "patient", "encounter", "person_id", "visit_occurrence_id", "provider_id").collect()))
    assert attached(person) == attached()
    assert len(attached(person)) == 2 * 2 + 1 + 1 + 2
