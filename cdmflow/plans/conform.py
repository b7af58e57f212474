"""Conforming built tables to their CDM 5.4 definitions.

Built tables carry the columns the build fills, under the names it uses.
Conforming renames legacy names, casts every column to its defined type,
adds defined columns the build lacks as NULL and drops anything else, so a
conformed table has exactly the standard columns in the standard order.
Row counts never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.plans.schemas import columns_of

# Older CDM column names and their 5.4 names.
LEGACY_NAMES = {
    "admitting_source_concept_id": "admitted_from_concept_id",
    "admitting_source_value": "admitted_from_source_value",
    "discharge_to_concept_id": "discharged_to_concept_id",
    "discharge_to_source_value": "discharged_to_source_value",
    "visit_detail_parent_id": "parent_visit_detail_id",
}

DEFAULT_CDM_VERSION_CONCEPT_ID = 756265  # the CDM 5.4 version concept


def conform(df: DataFrame, table: str, cdm_version_concept_id: int = DEFAULT_CDM_VERSION_CONCEPT_ID) -> DataFrame:
    """``df`` with exactly the defined columns of ``table``, cast to their types."""
    present = {LEGACY_NAMES.get(c, c): c for c in df.columns}
    out = []
    for column in columns_of(table):
        if column.name in present:
            expr = F.col(present[column.name]).cast(column.data_type)
        elif column.name == "cdm_version_concept_id":
            expr = F.lit(cdm_version_concept_id).cast(column.data_type)
        else:
            expr = F.lit(None).cast(column.data_type)
        out.append(expr.alias(column.name))
    return df.select(*out)


def column_report(conformed: DataFrame, table: str) -> DataFrame:
    """One row per defined column: position, type, nullability, filled rows.

    All columns are counted in one aggregation over the table.
    """
    columns = columns_of(table)
    counts = conformed.agg(*[F.count(F.col(c.name)).alias(c.name) for c in columns])
    pairs = ", ".join(f"'{c.name}', `{c.name}`" for c in columns)
    filled = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, filled_rows)")
    spark = conformed.sparkSession
    meta = spark.createDataFrame(
        [(table, c.name, i + 1, c.data_type, c.nullable) for i, c in enumerate(columns)],
        "table_name string, column_name string, column_position int, data_type string, nullable boolean")
    return meta.join(filled, "column_name").select(
        "table_name", "column_name", "column_position", "data_type", "nullable",
        F.col("filled_rows").cast("bigint").alias("filled_rows"))
