"""Encounter counts per class and start day, maintained from a stream.

The stream keeps, as Structured Streaming state, the running number of
encounters per (class, day, patient). In update mode every micro-batch
emits the new absolute values of the keys it touched; ``foreachBatch``
writes them into a table partitioned by month and recomputes only the months
those keys fall on (dynamic partition overwrite). A long history has many
thousand days, too many for a folder each. Because the emitted values
are absolute, replaying a micro-batch after a failure writes the same rows
again, so restarts from the checkpoint give the same result. Late rows for
a day already reported update that day.

Distinct patients per day need the per-patient state: counting them with a
single streaming aggregation is not possible, and a per-day set of patients
would grow without bound inside one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ENCOUNTER_COLUMNS = ("id string, start timestamp_ntz, stop timestamp_ntz, patient string, organization string, "
                     "provider string, payer string, encounterclass string, code string, description string, "
                     "base_encounter_cost double, reasoncode string, reasondescription string")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _write_months(rows: DataFrame, path: str) -> None:
    """Replaces the months that ``rows`` has; a month is in one file, or in several if it is large."""
    (rows.repartitionByRange("start_month", "start_day", "encounterclass").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("start_month").parquet(path))


def upsert_days(pairs_dir: str, days_dir: str):
    """A ``foreachBatch`` function merging updated (class, day, patient) counts."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Encounters without a start share month 0.
        month = F.coalesce(F.year("start_day") * 100 + F.month("start_day"), F.lit(0))
        merged = updates = batch.select("encounterclass", "start_day", "patient", "encounters",
                                        month.alias("start_month")).checkpoint(eager=True)
        if _exists(spark, pairs_dir):
            months = updates.select("start_month").distinct()
            stored = spark.read.parquet(pairs_dir).join(F.broadcast(months), "start_month", "left_semi")
            # Running counts only grow, so the larger one is the newer one.
            merged = (stored.unionByName(updates).groupBy("encounterclass", "start_day", "patient", "start_month")
                      .agg(F.max("encounters").alias("encounters")).checkpoint(eager=True))
        _write_months(merged, pairs_dir)
        _write_months(merged.groupBy("encounterclass", "start_day", "start_month").agg(
            F.sum("encounters").cast("bigint").alias("encounters"),
            F.count_distinct("patient").alias("patients")), days_dir)

    return apply


def start_encounter_counts(spark: SparkSession, source_dir: str, pairs_dir: str, days_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-day encounter counts in ``days_dir``."""
    reader = spark.readStream.schema(ENCOUNTER_COLUMNS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    encounters = reader.parquet(source_dir)
    per_patient = (encounters.select("encounterclass", F.to_date("start").alias("start_day"), "patient")
                   .groupBy("encounterclass", "start_day", "patient")
                   .agg(F.count(F.lit(1)).alias("encounters")))
    writer = (per_patient.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_days(pairs_dir, days_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_counts(spark: SparkSession, days_dir: str) -> DataFrame:
    """The maintained counts: (encounterclass, start_day, encounters, patients)."""
    return spark.read.parquet(days_dir).select("encounterclass", "start_day", "encounters", "patients")
