"""Helpers to compare Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

RECORD_AND_VOCABULARY_TABLES = [
    "patients", "providers", "encounters", "conditions", "medications", "immunizations",
    "procedures", "observations", "concept", "concept_relationship", "concept_ancestor",
    "source_to_concept_map", "drug_strength",
]


def duck(records_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RECORD_AND_VOCABULARY_TABLES:
        path = os.path.join(records_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~null",)
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        stamp = pd.Timestamp(value)
        return stamp.date().isoformat() if stamp == stamp.normalize() else stamp.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return float(value)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, ignore: tuple[str, ...] = ()) -> None:
    ours = spark_df.toPandas()
    assert list(ours.columns) == list(duck_frame.columns), (list(ours.columns), list(duck_frame.columns))
    cols = [c for c in ours.columns if c not in ignore]
    a, b = rows_of(ours, cols), rows_of(duck_frame, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [x for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]} vs {[y for x, y in zip(a, b) if x != y][:3]}"
    for c in ignore:
        ids = sorted(ours[c].tolist())
        assert ids == list(range(1, len(ids) + 1)), f"{c} is not 1..N"
