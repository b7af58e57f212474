"""Streaming ingest of lab observations into the measurement table.

Observation files arriving in a folder are read as a stream. Each
micro-batch is mapped to measurement rows by the same expressions and joins
as the batch job. The person and encounter-context tables are large and
static, so each micro-batch first narrows them to its own patients and
encounters (semi-joins on the batch's distinct keys) instead of joining the
whole tables every time.

Each micro-batch writes its rows into its own ``batch_id`` partition of the
sink with a dynamic partition overwrite. The source's progress is kept in
the checkpoint folder, and a micro-batch replayed after a failure replaces
its partition instead of adding to it, so a query that stops and restarts
resumes with no row lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdmflow.operators.facts import measurement_from_observations

OBSERVATION_COLUMNS = ("date timestamp_ntz, patient string, encounter string, category string, code string, "
                       "description string, value string, units string, type string")

STREAM_COLUMNS = ["person_id", "measurement_concept_id", "measurement_date", "value_as_number",
                  "value_as_concept_id", "unit_concept_id", "visit_occurrence_id", "provider_id",
                  "measurement_source_value", "value_source_value", "unit_source_value"]


def measurement_rows(batch: DataFrame, standard_map: DataFrame, source_map: DataFrame, person: DataFrame,
                     context: DataFrame) -> DataFrame:
    """Measurement rows of one batch of observations, static tables narrowed to it first."""
    patients = batch.select(F.col("patient").alias("person_source_value")).distinct()
    encounters = batch.select(F.col("encounter").alias("encounter_id")).distinct()
    person_needed = person.join(patients, "person_source_value", "left_semi")
    context_needed = context.join(encounters, "encounter_id", "left_semi")
    rows = measurement_from_observations(batch, standard_map, source_map, person_needed, context_needed)
    return rows.select(*STREAM_COLUMNS)


def write_batch(sink_dir: str, standard_map: DataFrame, source_map: DataFrame, person: DataFrame,
                context: DataFrame):
    """A ``foreachBatch`` function writing each micro-batch into its own partition."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = measurement_rows(batch, standard_map, source_map, person, context)
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink_dir))

    return apply


def start_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 standard_map: DataFrame, source_map: DataFrame, person: DataFrame, context: DataFrame,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending measurement rows to ``sink_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(OBSERVATION_COLUMNS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    observations = reader.parquet(source_dir)
    writer = (observations.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch(sink_dir, standard_map, source_map, person, context)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All measurement rows ingested so far."""
    return spark.read.parquet(sink_dir).select(*STREAM_COLUMNS)
