"""Helpers shared by the corpus operators: stored intermediate tables and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.session import stored


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_sample(rows: DataFrame, most: int) -> list:
    """At most ``most`` rows of each label, those first in the hash order of their ids.

    ``rows`` has ``id``, ``label`` and any other columns. Rows without a label are left
    out. What reaches the driver is bounded by the number of labels.
    """
    counts = {r.label: r.n for r in rows.where("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    # Twice the rate that would do on average, so that no label falls short.
    rate = F.create_map(*[F.lit(x) for label, n in sorted(counts.items()) for x in (label, 2.0 * most / n)])[F.col("label")]
    place = F.xxhash64("id")
    some = (rows.where(F.pmod(place, F.lit(1_000_000)) / 1_000_000 < rate).orderBy(place, *rows.columns).limit(3 * most * len(counts)).collect())
    taken: dict = dict.fromkeys(counts, 0)
    chosen = []
    for row in some:
        taken[row.label] += 1
        if taken[row.label] <= most:
            chosen.append(row)
    return chosen


# Links that one task joins up at a time. Fewer, larger parts leave less to do in the rounds between them.
EDGES_PER_TASK = 1_000_000


def _star_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The components within one partition's edges, each as edges from its nodes to its smallest one."""
    parts = [(b["u"].to_numpy(np.int64), b["v"].to_numpy(np.int64)) for b in batches]
    if not parts:
        return
    nodes, index = np.unique(np.concatenate([side for part in zip(*parts) for side in part]), return_inverse=True)
    a, b = np.split(index, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        # Every root takes the smallest root next to it; then all nodes follow their roots.
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    yield pd.DataFrame({"u": nodes[inner], "v": nodes[root[inner]]})


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Each node of the graph with the smallest node of its connected component.

    ``edges`` has two long columns, ``a`` and ``b``. Each partition first joins up
    its own edges, which leaves at most one edge for each of its nodes. Where
    components reach over several partitions, every round then links each
    node's larger neighbours to its smallest one, and each node's smaller
    neighbours (alternating large-star and small-star), until all nodes hang on
    their smallest. Rounds grow with the logarithm of the component size.
    Returns ``node`` and ``root``; roots are listed with themselves.
    """
    def joined(found: DataFrame, most: int) -> DataFrame:
        dealt = found.repartition(most // edges_per_task + 1, "u", "v")
        return stored(dealt.mapInPandas(_star_edges, "u long, v long"), "edges")

    edges = joined(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), edges.count())
    while True:
        ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
        ups = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.count("*").alias("n"))
        if ups.where("ups > 1 or (ups = 1 and n > 1)").isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = joined(small.unionByName(least.select("u", F.col("m").alias("v"))), edges.count())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
