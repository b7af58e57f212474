"""Running minimum / maximum over each key's ordered rows.

``running_extreme`` gives every row the maximum (or minimum) of a value
over the rows strictly before it, or strictly after it, in a total order
within its key. With a struct value ``(order..., payload)`` the maximum over
earlier rows is the previous row itself, so this also expresses ``lag``.

A key's rows are cut into segments, such as months, which are scanned apart from
each other, so a key with very many rows is spread over many tasks. What the
segments before hold is carried into each one as a single row at its head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of_day(day: Column) -> Column:
    """The segment of a day number: about a month's days."""
    return F.floor(day / 30)


def running_extreme(df: DataFrame, keys: list[str], order: list[Column], value: Column, out: str, segment: Column,
                    kind: str = "max", side: str = "before") -> DataFrame:
    """Add ``out``: the ``kind`` ('max'/'min') of ``value`` over the key's rows
    strictly ``side`` ('before'/'after') each row in ascending ``order``, nulls first.

    ``segment`` is a value that never falls from one row of a key to the next.
    """
    extreme = F.max if kind == "max" else F.min

    def others(within: list[str], by: list[Column], head: list[Column]) -> Column:
        # A frame that ends with the key is scanned anew for every row, so rows
        # after the current one are taken as those before it in reverse order.
        directed = [c.asc_nulls_first() if side == "before" else c.desc_nulls_last() for c in by]
        return extreme("__value").over(
            Window.partitionBy(*within).orderBy(*head, *directed).rowsBetween(Window.unboundedPreceding, -1))

    rows = df.withColumn("__segment", segment).withColumn("__value", value)
    states = rows.groupBy(*keys, "__segment").agg(extreme("__value").alias("__value"))
    carried = states.withColumn("__value", others(keys, [F.col("__segment")], [])).filter(F.col("__value").isNotNull())
    both = rows.withColumn("__carried", F.lit(0)).unionByName(carried.withColumn("__carried", F.lit(1)), allowMissingColumns=True)
    found = both.withColumn(out, others([*keys, "__segment"], order, [F.col("__carried").desc()]))
    return found.filter("__carried = 0").drop("__segment", "__value", "__carried")


def previous_value(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out: str, segment: Column) -> DataFrame:
    """``lag(value_col)`` over ``order_cols`` within ``keys``, as a running maximum.

    The maximum of (order..., value) over earlier rows is the previous row;
    rows tying on every order column and the value are interchangeable.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)],
                      F.col(value_col).alias("v"))
    order = [F.col(c) for c in [*order_cols, value_col]]
    out_df = running_extreme(df, keys, order, packed, "__prev", segment)
    return out_df.withColumn(out, F.col("__prev.v")).drop("__prev")
