"""Updating stored tables with new records instead of rebuilding them.

``update_condition_eras`` recomputes eras only for the (person, concept)
keys a batch of new diagnoses touches and replaces exactly those keys'
eras; ``upsert_person`` merges a change set of patient rows into the stored
person table, keeping ids stable. Both record which batches they applied,
so applying the same batch again changes nothing, and both replace a table
only through a committed new version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.operators import eras, people
from cdmflow.operators.ids import dense_ids

APPLIED_TABLE = "applied_batches"


def _applied(spark: SparkSession, store, schema: str | None, target: str, batch_id: str) -> bool:
    if not store.has_table(spark, APPLIED_TABLE, schema):
        return False
    done = store.read(spark, APPLIED_TABLE, schema)
    return done.filter((F.col("target") == target) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def _mark_applied(spark: SparkSession, store, schema: str | None, target: str, batch_id: str) -> None:
    row = spark.createDataFrame([(target, batch_id)], "target string, batch_id string")
    store.write(row, APPLIED_TABLE, schema, mode="append")


def _batch_table(table: str, batch_id: str) -> str:
    # The hash tells apart batches whose ids differ only in punctuation.
    readable = "".join(ch if ch.isalnum() else "_" for ch in batch_id)
    return f"{table}__batch__{readable}_{hashlib.sha256(batch_id.encode()).hexdigest()[:12]}"


def stored_occurrences(spark: SparkSession, store, schema: str | None, table: str) -> DataFrame:
    """The base occurrence table plus every batch added to it."""
    base = store.read(spark, table, schema)
    prefix = f"{table}__batch__"
    for name in store.list_tables(spark, schema):
        if name.startswith(prefix):
            base = base.unionByName(store.read(spark, name, schema).select(*base.columns))
    return base


def update_condition_eras(spark: SparkSession, store, new_occurrences: DataFrame, batch_id: str,
                          schema: str | None = None, occurrences_table: str = "condition_occurrence",
                          eras_table: str = "condition_era") -> DataFrame:
    """Add a batch of condition occurrences and refresh the eras it affects.

    The batch is stored as its own table beside the base occurrences
    (overwritten if written before), then the eras of the touched keys are
    merged again from all stored occurrences; eras of untouched keys are kept
    as stored. Every step can be rerun after a failure with the same result.
    Era ids of the result are renumbered 1..N in (person, concept, start) order.
    """
    if _applied(spark, store, schema, eras_table, batch_id):
        return store.read(spark, eras_table, schema)
    columns = store.read(spark, occurrences_table, schema).columns
    store.write(new_occurrences.select(*columns), _batch_table(occurrences_table, batch_id), schema)
    batch = store.read(spark, _batch_table(occurrences_table, batch_id), schema)
    occurrences = stored_occurrences(spark, store, schema, occurrences_table)
    touched = batch.select("person_id", "condition_concept_id").distinct()
    affected = occurrences.join(touched, ["person_id", "condition_concept_id"], "left_semi")
    fresh = eras.condition_era(affected).drop("condition_era_id")
    kept = (store.read(spark, eras_table, schema).drop("condition_era_id")
            .join(touched, ["person_id", "condition_concept_id"], "left_anti"))
    order = [F.col(c).asc_nulls_last() for c in ("person_id", "condition_concept_id", "condition_era_start_date")]
    merged = dense_ids(kept.unionByName(fresh), "condition_era_id", order)
    store.write(merged, eras_table, schema)
    _mark_applied(spark, store, schema, eras_table, batch_id)
    return store.read(spark, eras_table, schema)


def upsert_person(spark: SparkSession, store, changes: DataFrame, batch_id: str, schema: str | None = None,
                  table: str = "person") -> DataFrame:
    """Merge changed patient rows into the stored person table.

    Matching persons keep their id and take the change's coded columns; new
    patients get ids after the current largest, in ascending patient id;
    a change with no gender removes the person.
    """
    if _applied(spark, store, schema, table, batch_id):
        return store.read(spark, table, schema)
    stored = store.read(spark, table, schema)
    coded = people.person_rows(changes.filter(F.col("gender").isNotNull()))
    ids = stored.select(F.col("person_source_value").alias("__psv"), F.col("person_id").alias("__pid"))
    matched = coded.join(ids, F.col("person_source_value") == F.col("__psv"), "left")
    updated = matched.filter(F.col("__pid").isNotNull()).withColumn("person_id", F.col("__pid")) \
        .drop("__psv", "__pid")
    largest = stored.agg(F.coalesce(F.max("person_id"), F.lit(0)).alias("m")).first()["m"]
    added = dense_ids(matched.filter(F.col("__pid").isNull()).drop("__psv", "__pid"), "person_id",
                      [F.col("person_source_value").asc_nulls_last()])
    added = added.withColumn("person_id", F.col("person_id") + F.lit(largest))
    changed_ids = changes.select(F.col("id").alias("__cid"))
    untouched = stored.join(changed_ids, F.col("person_source_value") == F.col("__cid"), "left_anti")
    columns = stored.columns
    result = (untouched.select(*columns)
              .unionByName(updated.select(*columns))
              .unionByName(added.select(*columns)))
    store.write(result, table, schema)
    _mark_applied(spark, store, schema, table, batch_id)
    return store.read(spark, table, schema)
