"""Physical plans of the main steps: no cartesian products, nested-loop joins
or Python evaluation, and filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from cdmflow import jobs
from cdmflow.operators import analytics, facts, visits
from cdmflow.plans.build import BUILDERS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, small_dir):
    return jobs.cdm_build(spark, small_dir)


def test_main_steps_have_no_pairwise_or_python_operators(built):
    b = built
    std, src = b.table("source_to_standard_vocab_map"), b.table("source_to_source_vocab_map")
    person, context = b.table("person"), b.table("encounter_context")
    frames = {
        "visit candidates": visits.assign_visit_candidates(b.source("encounters"), b.table("all_visits")),
        "final visits": visits.final_visit_ids(
            visits.assign_visit_candidates(b.source("encounters"), b.table("all_visits"))),
        "measurement": facts.measurement_from_observations(b.source("observations"), std, src, person, context),
        "drugs": facts._drug_rows(b.source("medications").select("patient", "encounter", "code", "start", "stop"),
                                  "RxNorm", std, src, person, context, "start", "stop"),
        "readmissions": analytics.inpatient_readmissions(b.table("visit_occurrence")),
        "co-occurrence": analytics.condition_cooccurrence(b.table("condition_occurrence")),
    }
    for name, df in frames.items():
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns_with_pushed_filters(built):
    b = built
    std = b.table("source_to_standard_vocab_map")
    targets = std.filter("target_domain_id = 'Condition' AND target_standard_concept = 'S'").select(
        "source_code", "target_concept_id")
    plan = _plan(targets)
    assert "PushedFilters: [IsNotNull(target_domain_id)" in plan or "EqualTo(target_domain_id,Condition)" in plan
    assert "source_code_description" not in plan


def test_events_are_not_shuffled_to_find_their_persons(spark, built):
    b, limit = built, "spark.sql.autoBroadcastJoinThreshold"
    b.table("encounter_context"), b.table("person")
    before = spark.conf.get(limit)
    # As if there were too many persons for Spark to send them to all tasks by itself.
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(BUILDERS["stage_conditions"](b))
    finally:
        spark.conf.set(limit, before)
    assert plan.count("BroadcastHashJoin") == 1 and "hashpartitioning(patient" not in plan
