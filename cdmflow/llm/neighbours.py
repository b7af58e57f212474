"""Finds each query's nearest vectors by a block matrix join.

Queries and candidates are packed into blocks, and every pair of blocks is one
row to work on. Products of vectors rounded to 8-bit integers come with a bound
on their error; only pairs whose bound reaches the query's best so far are
computed again from the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.llm.tables import stored

BLOCK_ROWS = 8192
TILE_ROWS = 1024
NEIGHBOURS = 20

_BLOCK = "dim int, block long, ids binary, vectors binary"


def _pack(equal: int | None):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """One block of vectors in id order, with at most ``equal`` of the same vector."""
        rows = rows.sort_values("id", kind="stable")
        vectors = np.stack(rows["vector"]).astype(np.float64)
        keep = np.ones(len(rows), bool)
        if equal:
            same = pd.Series([v.tobytes() for v in vectors])
            keep = same.groupby(same).cumcount().to_numpy() < equal
        return pd.DataFrame({"dim": rows["dim"].iloc[:1].to_numpy(), "block": rows["block"].iloc[:1].to_numpy(),
                             "ids": [rows["id"].to_numpy(np.int64)[keep].tobytes()], "vectors": [vectors[keep].tobytes()]})
    return run


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integers, their scales and the lengths of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def nearest_in_block(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` largest inner products of each query with one block, ties to smaller ids."""
    small_q, scale_q, lost_q = _rounded(queries)
    # Products of 8-bit integers are exact in these floats up to about a thousand dimensions, and within the bound beyond.
    small_q, length_q = small_q.astype(np.float32), np.linalg.norm(queries, axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    for begin in range(0, len(ids), TILE_ROWS):
        tile = vectors[begin:begin + TILE_ROWS]
        small, scale, lost = _rounded(tile)
        about = (small_q @ small.T.astype(np.float32)).astype(np.float64) * scale_q[:, None] * scale
        length = np.linalg.norm(tile, axis=1)
        error = length_q[:, None] * lost + lost_q[:, None] * (length + lost) + 1e-6 * length_q[:, None] * length
        floor = least
        if len(tile) > k:
            sure = np.partition(about - error, -k - 1, axis=1)[:, -k - 1]
            floor = np.maximum(least, sure)
        which, at = np.nonzero(about + error >= floor[:, None])
        for some in range(0, len(which), 65_536):
            q, c = which[some:some + 65_536], at[some:some + 65_536]
            # A row's sum depends on that row alone, so equal vectors tie.
            exact = (queries[q] * tile[c]).sum(axis=1)
            for i, vec, score in zip(q.tolist(), ids[begin + c].tolist(), exact.tolist()):
                if vec == query_ids[i]:
                    continue
                heap = heaps[i]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec))
                else:
                    heapq.heappushpop(heap, (score, -vec))
                if len(heap) == k:
                    least[i] = heap[0][0]
    for query, heap in zip(query_ids.tolist(), heaps):
        yield from ((query, -vec, score) for score, vec in heap)


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (np.frombuffer(v, np.float64).reshape(-1, row.dim) for v in (row.queries, row.vectors))
                found = nearest_in_block(np.frombuffer(row.query_ids, np.int64), a, np.frombuffer(row.ids, np.int64), b, k)
                yield pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product, nearest first.

    Both tables have an id and an array of numbers. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query's own id is no candidate. Vectors take no part if null, empty, zero,
    or with null or non-finite components, and meet only vectors of the same
    length. Of rows that repeat an id, the one with the smallest vector counts.
    """
    def blocks(rows: DataFrame, equal: int | None) -> DataFrame:
        unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        fit = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
               .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~unfit & F.exists("vector", lambda x: x != 0)))
        fit = fit.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))
        number = 1 + rows.count() // block_rows
        return (fit.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number))).groupBy("dim", "block")
                .applyInPandas(_pack(equal), _BLOCK))

    # Of equal vectors, an answer holds the k smallest ids, beside the query's own.
    packed = stored(blocks(vectors, k + 1), "vectors")
    asked = blocks(queries, None).select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = asked.join(packed.select("dim", "block"), "dim")
    found = pairs.join(packed, ["dim", "block"]).mapInPandas(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
