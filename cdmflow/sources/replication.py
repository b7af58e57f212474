"""Copying tables between stores: transfers, backups, restores, publishing.

Each table is read once and written once; its row count is taken while the
rows are written (``DataFrame.observe``), not by scanning the source again,
so a report states the rows that actually moved. A checksum taken in the same
pass shows whether the target holds the same values. A copy of a store onto
itself is refused before anything is read. Only tables missing from the
source are skipped; any other failure propagates.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdmflow.sources.stores import PathStore

# CDM tables a transfer copies by default.
DEFAULT_CDM_TRANSFER = ["person", "observation_period", "visit_occurrence", "visit_detail",
                        "condition_occurrence", "drug_exposure", "procedure_occurrence", "device_exposure",
                        "measurement", "observation", "death", "provider", "cdm_source", "condition_era",
                        "drug_era", "dose_era"]
VOCABULARY_TRANSFER = ["concept", "vocabulary", "domain", "concept_class", "concept_relationship",
                       "relationship", "concept_synonym", "concept_ancestor", "source_to_concept_map",
                       "drug_strength"]
DEFAULT_BACKUP_SCHEMAS = ["webapi", "results"]

REPORT_SCHEMA = "table_name string, rows_copied bigint, status string, seconds double"


class SelfCopyRefused(ValueError):
    """Source and target are the same place; copying would destroy the data."""


def _refuse_self_copy(spark: SparkSession, source, target, source_schema, target_schema) -> None:
    same = source == target and source_schema == target_schema
    if isinstance(source, PathStore) and isinstance(target, PathStore):
        same = source.full_path(spark, source_schema) == target.full_path(spark, target_schema)
    if same:
        raise SelfCopyRefused(f"refusing to copy {source!r} schema {source_schema!r} onto itself")


def _contents(columns: list[str]) -> list[Column]:
    """Aggregates that tell two tables apart: the number of rows and a checksum of all values.

    The checksum adds up one hash per row, so the order of rows doesn't matter
    and repeated rows count each time. Hashing skips nulls; a flag per column
    marks where they stood.
    """
    cells = [cell for c in columns for cell in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("checksum")]


def _copy(spark: SparkSession, source, target, table: str, source_schema: str | None, target_schema: str | None):
    """Copies one table; returns what was read from it and its contents as they went by."""
    df = source.read(spark, table, source_schema)
    moved = Observation(f"copy_{table}")
    target.write(df.observe(moved, *_contents(df.columns)), table, target_schema, mode="overwrite")
    return df, moved.get


def copy_table(spark: SparkSession, source, target, table: str, source_schema: str | None = None,
               target_schema: str | None = None) -> tuple[int, float]:
    """Copy one table, replacing the target's; returns (rows moved, seconds)."""
    began = time.monotonic()
    _, moved = _copy(spark, source, target, table, source_schema, target_schema)
    return int(moved["rows"]), time.monotonic() - began


def copy_tables(spark: SparkSession, source, target, tables: list[str], source_schema: str | None = None,
                target_schema: str | None = None) -> DataFrame:
    """Copy each listed table present in the source; one report row per listed table."""
    _refuse_self_copy(spark, source, target, source_schema, target_schema)
    report = []
    for table in tables:
        if not source.has_table(spark, table, source_schema):
            report.append((table, None, "skipped", 0.0))
            continue
        rows, seconds = copy_table(spark, source, target, table, source_schema, target_schema)
        report.append((table, rows, "copied", seconds))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def transfer_cdm(spark: SparkSession, source, target, tables: list[str] | None = None,
                 source_schema: str | None = None, target_schema: str | None = None) -> DataFrame:
    """Copy CDM tables (default: the sixteen filled or era tables) between stores.

    Rerunning after an interruption overwrites every listed table again, so
    it ends in the same target and report.
    """
    return copy_tables(spark, source, target, tables or DEFAULT_CDM_TRANSFER, source_schema, target_schema)


def transfer_vocabulary(spark: SparkSession, source, target, source_schema: str | None = None,
                        target_schema: str | None = None) -> DataFrame:
    """Copy the vocabulary tables between stores."""
    return copy_tables(spark, source, target, VOCABULARY_TRANSFER, source_schema, target_schema)


def list_tables(spark: SparkSession, store, schema: str) -> DataFrame:
    """Base tables of a schema, sorted, with their 1-based position."""
    names = store.list_tables(spark, schema) if store.has_schema(spark, schema) else []
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(sorted(names))],
                                 "table_name string, row_order int")


def backup_schemas(spark: SparkSession, source, backup, schemas: list[str] | None = None) -> DataFrame:
    """Copy every base table of each schema into the same schema of ``backup``.

    Backup tables without a source counterpart are left alone. A schema the
    source lacks gives no rows.
    """
    wanted = schemas or DEFAULT_BACKUP_SCHEMAS
    for schema in wanted:
        _refuse_self_copy(spark, source, backup, schema, schema)
    report = []
    for schema in wanted:
        if not source.has_schema(spark, schema):
            continue
        for table in sorted(source.list_tables(spark, schema)):
            rows, seconds = copy_table(spark, source, backup, table, schema, schema)
            report.append((schema, table, rows, "copied", seconds))
    return spark.createDataFrame(
        report, "schema_name string, table_name string, rows_copied bigint, status string, seconds double")


def restore_schemas(spark: SparkSession, backup, working, schemas: list[str] | None = None) -> DataFrame:
    """The reverse of ``backup_schemas``: backup tables replace working tables."""
    return backup_schemas(spark, backup, working, schemas)


def copy_report(spark: SparkSession, source, target, tables: list[str], source_schema: str | None = None,
                target_schema: str | None = None) -> DataFrame:
    """Copy tables and report the rows that moved, the rows in the target afterwards, and whether they match.

    A copy matches if it holds as many rows and every value is the same. The
    source is read once: its side is taken while the rows are written.
    """
    _refuse_self_copy(spark, source, target, source_schema, target_schema)
    report = []
    for table in tables:
        if not source.has_table(spark, table, source_schema):
            report.append((table, None, None, False, "skipped"))
            continue
        df, moved = _copy(spark, source, target, table, source_schema, target_schema)
        # A store may keep a column under a wider type; values are compared in the source's.
        stored = target.read(spark, table, target_schema).select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in df.schema])
        found = stored.agg(*_contents(df.columns)).first()
        same = (moved["rows"], moved["checksum"]) == (found["rows"], found["checksum"])
        report.append((table, moved["rows"], found["rows"], same, "copied"))
    return spark.createDataFrame(
        report, "table_name string, source_rows bigint, target_rows bigint, matches boolean, status string")


def materialize(df: DataFrame, store, table: str, schema: str | None = None) -> DataFrame:
    """Replace a stored table with a query result and read it back.

    The store writes a new version and switches to it only once the write
    committed, so a failure leaves the old content in place.
    """
    store.write(df, table, schema, mode="overwrite")
    return store.read(df.sparkSession, table, schema)


def publish_cdm(spark: SparkSession, staged, target, failed_checks: int, force: bool = False,
                with_vocabulary: bool = True, vocabulary_store=None, tables: list[str] | None = None) -> DataFrame:
    """Copy a staged CDM (and vocabulary) only when no check failed, or when forced.

    ``failed_checks`` is the number of failing constraint and link check
    rows. When blocked, nothing is written and every listed table is
    reported as 'blocked'.
    """
    cdm_tables = tables or DEFAULT_CDM_TRANSFER
    listed = cdm_tables + (VOCABULARY_TRANSFER if with_vocabulary else [])
    schema = "table_name string, status string, rows_copied bigint, failed_checks bigint"
    if failed_checks and not force:
        return spark.createDataFrame([(t, "blocked", None, failed_checks) for t in listed], schema)
    parts = [copy_tables(spark, staged, target, cdm_tables)]
    if with_vocabulary:
        parts.append(copy_tables(spark, vocabulary_store or staged, target, VOCABULARY_TRANSFER))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("table_name", "status", F.when(F.col("status") == "copied", F.col("rows_copied"))
                      .alias("rows_copied"), F.lit(failed_checks).cast("bigint").alias("failed_checks"))


def failed_check_count(constraints: DataFrame, links: DataFrame) -> int:
    """Failing rows of a constraint report and a link report, together."""
    bad = (constraints.filter(~F.col("passed")).select(F.lit(1).alias("x"))
           .unionByName(links.filter(F.col("orphan_rows") > 0).select(F.lit(1).alias("x"))))
    return bad.count()


def federated_join(spark: SparkSession, records_store, vocabulary_store, records_schema: str | None = None,
                   vocabulary_schema: str | None = None) -> DataFrame:
    """Diagnoses from one store joined to concepts held in another.

    Each diagnosis row gets the SNOMED concept its code names (id, name,
    domain, standard flag), NULL when the vocabulary lacks the code.
    """
    conditions = records_store.read(spark, "conditions", records_schema)
    concept = (vocabulary_store.read(spark, "concept", vocabulary_schema)
               .filter(F.col("vocabulary_id") == "SNOMED")
               .select(F.col("concept_code").alias("__code"), "concept_id", "concept_name", "domain_id",
                       "standard_concept"))
    return (conditions.join(concept, F.col("code") == F.col("__code"), "left")
            .select("patient", "encounter", "code", "start", "stop", "concept_id", "concept_name",
                    "domain_id", "standard_concept"))
