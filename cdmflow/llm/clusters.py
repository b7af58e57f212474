"""Groups vectors around centroids, exactly and in integers.

Distances are compared after a Walsh-Hadamard transform, which multiplies all
squared distances by the number of components. Its first coefficients describe a
vector coarsely, so their differences add up quickly: a centroid whose sum is
already above a known distance can't be the nearest one and is dropped, and only
the few that are left are compared in all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import stored

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
BLOCK_ROWS = 4096
# Above this size of a component, sums of squares may not fit 64 bits and plain Python integers take over.
SAFE = 1 << 20


def transform(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, coarse coefficients first."""
    n = vectors.shape[1]
    bits = n.bit_length() - 1
    # In this order of components, coefficient 0 is the sum, 1 compares the halves, 2 and 3 the quarters, and so on.
    out = vectors[:, [int(f"{i:0{bits}b}"[::-1], 2) for i in range(n)]]
    width = 1
    while width < n:
        pairs = out.reshape(len(out), -1, 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        width *= 2
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties to the smaller number) and its squared distance; both transformed."""
    n = vectors.shape[1]
    sums = np.zeros((len(vectors), len(centroids)), vectors.dtype)
    for k in range(4):
        sums += (vectors[:, k, None] - centroids[None, :, k]) ** 2
    # The centroid that looks best so far gives a distance that the nearest one can't exceed.
    some = centroids[sums.argmin(axis=1)]
    least = ((vectors - some) ** 2).sum(axis=1)
    row, at = np.nonzero(sums <= least[:, None])
    total, begin = sums[row, at], 4
    while begin < n:
        total = total + ((vectors[row, begin:2 * begin] - centroids[at, begin:2 * begin]) ** 2).sum(axis=1)
        keep = total <= least[row]
        row, at, total, begin = row[keep], at[keep], total[keep], 2 * begin
    # Rows are in order, and centroids within a row too, so the first of the least totals wins.
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))[:len(vectors)]
    best = np.minimum.reduceat(total, first) if len(first) else total
    hits = np.flatnonzero(total == np.repeat(best, np.diff(np.append(first, len(row)))))
    hits = hits[np.append(True, row[hits][1:] != row[hits][:-1])[:len(hits)]]
    return at[hits], total[hits] // n


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of transformed vectors."""
    for batch in batches:
        for begin in range(0, len(batch), BLOCK_ROWS):
            part = batch.iloc[begin:begin + BLOCK_ROWS]
            exact = np.floor(np.stack(part["vector"]).astype(np.float64) * SCALE)
            large = np.abs(exact).max(axis=1) >= SAFE
            for rows in (np.flatnonzero(~large), np.flatnonzero(large)):
                if len(rows):
                    # Too large components are kept as they are and turned into integers where they are used.
                    values = exact[rows] if large[rows[0]] else transform(exact[rows].astype(np.int64)).astype(np.int32)
                    ids = part["id"].iloc[rows]
                    yield pd.DataFrame({"ids": [ids.fillna(0).to_numpy(np.int64).tobytes()], "known": [ids.notna().to_numpy().tobytes()],
                                        "large": [bool(large[rows[0]])], "vectors": [values.tobytes()]})


def _unpacked(row) -> np.ndarray:
    if row.large:
        exact = np.frombuffer(row.vectors, np.float64).reshape(-1, COMPONENTS)
        return transform(np.array([[int(x) for x in v] for v in exact], object))
    return np.frombuffer(row.vectors, np.int32).reshape(-1, COMPONENTS).astype(np.int64)


def _assigned(row, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _unpacked(row)
    huge = row.large or max((abs(x) for c in centroids for x in c), default=0) >= SAFE
    means = transform(np.array(centroids, object))
    return (vectors, *nearest(vectors.astype(object) if huge else vectors, means if huge else means.astype(np.int64)))


def _sums(centroids: list[list[int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each centroid's count and the sums of its vectors' components, over all rows of the task."""
        counts = [0] * len(centroids)
        sums = np.zeros((len(centroids), COMPONENTS), object)
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors, cluster, _ = _assigned(row, centroids)
                for c in np.unique(cluster).tolist():
                    mine = vectors[cluster == c]
                    counts[c] += len(mine)
                    sums[c] += mine.sum(axis=0)
        # The transform is its own inverse, but for the number of components.
        sums = _restored(sums)
        yield pd.DataFrame([(c, -1, str(n)) for c, n in enumerate(counts)]
                           + [(c, k, str(x)) for c, v in enumerate(sums) for k, x in enumerate(v)], columns=["cluster", "at", "total"])
    return run


def _restored(coefficients: np.ndarray) -> np.ndarray:
    """The integers whose transform this is."""
    n = coefficients.shape[1]
    bits = n.bit_length() - 1
    order = [int(f"{i:0{bits}b}"[::-1], 2) for i in range(n)]
    # ``transform`` reorders its input; here the output has to be put in order.
    return (transform(coefficients[:, order]) // n)[:, order]


def _labels(centroids: list[list[int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                _, cluster, distance = _assigned(row, centroids)
                ids = pd.array(np.frombuffer(row.ids, np.int64), "Int64")
                ids[~np.frombuffer(row.known, bool)] = pd.NA
                yield pd.DataFrame({"id": ids, "cluster": cluster.astype(np.int32), "distance": pd.array(
                    [int(d) if d < 1 << 63 else None for d in distance], "Int64")})
    return run


def clustered(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", centroids: int = CENTROIDS,
              rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Each vector with its cluster, its squared distance, the clusters' and the total inertia and the centroid's digest.

    Vectors must have 64 components, none null or not finite; others are left
    out. A component x counts as the integer ``floor(256 * x)``. The first
    centroids are the vectors whose ids come first by the SHA-256 of
    ``seed:id``; all of them, if there are fewer. Each round moves every centroid
    to the mean of its vectors, rounded down; one without vectors stays. Ties go
    to the centroid with the smaller number. Vectors without id take part, but
    don't start a centroid unless others run out. Repeated rows count each time.
    Distances and sums beyond 64 bits are null. Only centroids reach the driver.
    """
    fit = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == COMPONENTS) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = fit.orderBy(place.asc_nulls_last(), "vector").limit(centroids).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result.replace("vec_id", id_col))
    means = [[int(x) for x in np.floor(np.array(r.vector) * SCALE)] for r in first]
    packed = stored(fit.mapInPandas(_packed, "ids binary, known binary, large boolean, vectors binary"), "vectors")
    for _ in range(rounds):
        parts = packed.mapInPandas(_sums(means), "cluster int, at int, total string")
        totals = parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        found = {(r["cluster"], r["at"]): int(r["total"]) for r in totals}
        means = [[found[c, k] // found[c, -1] for k in range(COMPONENTS)] if found.get((c, -1)) else mean
                 for c, mean in enumerate(means)]
    labelled = stored(packed.mapInPandas(_labels(means), "id long, cluster int, distance long"), "labelled")
    inertia = {r["cluster"]: int(r["total"]) for r in labelled.groupBy("cluster").agg(
        F.sum(F.coalesce(F.col("distance").cast("decimal(20,0)"), F.lit(str(1 << 63)).cast("decimal(20,0)"))).alias("total")).collect()}
    bounded = lambda n: n if n < 1 << 63 else None
    table = vectors.sparkSession.createDataFrame(
        [(c, bounded(inertia.get(c, 0)), bounded(sum(inertia.values())), hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest())
         for c, mean in enumerate(means)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
