"""Dense row ids 1..N without pulling a table into one partition.

A global ``row_number()`` with no partitioning runs in a single task. Here
rows are range-partitioned on the order (or kept as they are when the order
does not matter), fixed with a reliable checkpoint so both passes below see
the same partitions, numbered inside each partition, and shifted by the
number of rows in all earlier partitions. Only the per-partition counts,
one row per partition, are combined in one place and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_ids(df: DataFrame, id_col: str, order_by: list[Column] | None = None,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N, in ``order_by`` order when given.

    ``order_by`` must be a total order for repeatable ids (rows that tie on
    every ordering column get consecutive ids in an arbitrary order). The id
    column comes first in the result.
    """
    n = _partitions(df, partitions)
    staged = df
    if order_by:
        staged = staged.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    staged = staged.checkpoint(eager=True)
    tagged = staged.withColumn("__row", F.monotonically_increasing_id())
    tagged = (tagged
              .withColumn("__part", F.shiftright("__row", _POSITION_BITS))
              .withColumn("__pos", F.col("__row") - F.shiftleft(F.col("__part"), _POSITION_BITS)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # At most one row per partition: a bounded table, safe to order in one task.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    cols = [c for c in df.columns if c != id_col]
    return numbered.select((F.col("__offset") + F.col("__pos") + 1).cast("bigint").alias(id_col), *cols)
