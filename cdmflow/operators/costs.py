"""What visits cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.operators.ids import dense_ids

COST_TYPE_CONCEPT = 32817    # taken from a health record


def visit_costs(visit_occurrence: DataFrame, final_visit_ids: DataFrame, encounters: DataFrame,
                events: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row per visit with the total cost of its encounters and of what was recorded in them.

    ``events`` are record tables, each with the name of its cost column; their
    repeated rows count each time, those of encounters once. Events are added up
    per encounter first, so the joins move one row for each.
    """
    recorded = reduce(DataFrame.unionByName, [df.select("encounter", F.col(cost).cast("double").alias("more")) for df, cost in events])
    recorded = recorded.groupBy("encounter").agg(F.sum("more").alias("more"))
    own = encounters.groupBy("id").agg(F.max(F.col("base_encounter_cost").cast("double")).alias("own"))
    chosen = final_visit_ids.select("encounter_id", F.col("visit_occurrence_id_new").alias("cost_event_id")).distinct()
    spent = (chosen.join(own, F.col("encounter_id") == F.col("id")).join(recorded, F.col("encounter_id") == F.col("encounter"), "left")
             .groupBy("cost_event_id").agg(F.sum(F.coalesce("own", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))).alias("total_cost")))
    visits = visit_occurrence.select(F.col("visit_occurrence_id").alias("cost_event_id")).distinct()
    rows = visits.join(spent, "cost_event_id", "left").select(
        "cost_event_id", F.lit("Visit").alias("cost_domain_id"), F.lit(COST_TYPE_CONCEPT).alias("cost_type_concept_id"),
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"))
    return dense_ids(rows, "cost_id", [F.col("cost_event_id").asc()])
