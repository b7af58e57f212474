"""Combining two CDMs into one by shifting the second's ids.

For each kind of id the offset is the largest id of that kind in the first
CDM; every id and every reference of that kind in the second CDM moves up
by it, so no id collides and references stay consistent. Concept ids are
never shifted, and persons are not matched across the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind of id -> (table holding the ids, id column).
ID_KINDS = {
    "person": ("person", "person_id"),
    "provider": ("provider", "provider_id"),
    "visit_occurrence": ("visit_occurrence", "visit_occurrence_id"),
    "visit_detail": ("visit_detail", "visit_detail_id"),
    "observation_period": ("observation_period", "observation_period_id"),
    "condition_occurrence": ("condition_occurrence", "condition_occurrence_id"),
    "drug_exposure": ("drug_exposure", "drug_exposure_id"),
    "procedure_occurrence": ("procedure_occurrence", "procedure_occurrence_id"),
    "device_exposure": ("device_exposure", "device_exposure_id"),
    "measurement": ("measurement", "measurement_id"),
    "observation": ("observation", "observation_id"),
    "condition_era": ("condition_era", "condition_era_id"),
    "drug_era": ("drug_era", "drug_era_id"),
}
# Columns referring to an id kind, beyond the id columns themselves.
REFERENCES = {
    "preceding_visit_occurrence_id": "visit_occurrence",
    "preceding_visit_detail_id": "visit_detail",
    "parent_visit_detail_id": "visit_detail",
}


def _kind_of(column: str) -> str | None:
    if column in REFERENCES:
        return REFERENCES[column]
    for kind, (_, id_col) in ID_KINDS.items():
        if column == id_col:
            return kind
    return None


def id_offsets(cdm_a: dict[str, DataFrame]) -> dict[str, int]:
    """The largest id of each kind in ``cdm_a`` (0 when the table is absent or empty).

    All maxima come from one small aggregation per table; only the scalars
    reach the driver.
    """
    offsets = {}
    for kind, (table, id_col) in ID_KINDS.items():
        if table in cdm_a:
            offsets[kind] = int(cdm_a[table].agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0])
        else:
            offsets[kind] = 0
    return offsets


def shift_ids(df: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Every id and reference column of ``df`` moved up by its kind's offset."""
    out = []
    for c in df.columns:
        kind = _kind_of(c)
        out.append((F.col(c) + F.lit(offsets[kind])).alias(c) if kind else F.col(c))
    return df.select(*out)


def combine_cdm(cdm_a: dict[str, DataFrame], cdm_b: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table of both CDMs, B shifted past A, with a ``source`` column 'a' or 'b'."""
    offsets = id_offsets(cdm_a)
    combined = {}
    for table in sorted(set(cdm_a) | set(cdm_b)):
        parts = []
        if table in cdm_a:
            parts.append(cdm_a[table].withColumn("source", F.lit("a")))
        if table in cdm_b:
            parts.append(shift_ids(cdm_b[table], offsets).withColumn("source", F.lit("b")))
        combined[table] = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return combined
