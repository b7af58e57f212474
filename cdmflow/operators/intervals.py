"""Merging date intervals into continuous spans ("eras").

Only the latest end of the intervals that start on one day matters to a span,
so the rows of a key are first reduced to one per start day (partly before they
are shuffled). However many rows a key has, no more are left of it than there
are days. Those are scanned in the order of their days: a day opens a new span
if it lies more than ``gap_days`` after the largest end of all days before it.
Nested intervals stay inside their span, and zero-length intervals are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_spans(days: DataFrame, keys: list[str], start: str, end: str, gap_days: int, label: str = "__span") -> DataFrame:
    """Add ``label``, numbering each key's spans 1, 2, ... in time order.

    ``days`` has one row per key and start date, with the latest end of the
    intervals that start then.
    """
    ordered = Window.partitionBy(*keys).orderBy(start)
    latest = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = days.withColumn("__opens", (latest.isNull() | (F.datediff(F.col(start), latest) > gap_days)).cast("int"))
    return opens.withColumn(label, F.sum("__opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("__opens")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, gap_days: int,
                    span_start: str = "span_start", span_end: str = "span_end",
                    count_col: str | None = "interval_count", sums: tuple[str, ...] = ()) -> DataFrame:
    """One row per span: ``keys``, earliest start, largest end, row count.

    Rows with a NULL start or end, or an end before the start, are left out;
    callers that impute ends do so before calling. The columns named in ``sums``
    are added up per span (for example counts, when merging spans that were
    merged before). ``start`` and ``end`` are dates.
    """
    valid = df.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    totals = ["__rows", *sums]
    days = valid.withColumn("__rows", F.lit(1)).groupBy(*keys, start).agg(
        F.max(end).alias(end), *[F.sum(c).alias(c) for c in totals])
    spans = label_spans(days, keys, start, end, gap_days).groupBy(*keys, "__span").agg(
        F.min(start).alias(span_start), F.max(end).alias(span_end), *[F.sum(c).alias(c) for c in totals])
    spans = spans.drop("__span")
    return spans.withColumnRenamed("__rows", count_col) if count_col else spans.drop("__rows")
