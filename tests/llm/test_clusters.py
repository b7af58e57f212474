"""Centroid clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cdmflow.llm import clusters


def plain(rows: list[tuple[int | None, list | None]], centroids: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    means = [v for _, v in first[:centroids]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(means)), key=lambda c: (square(v, means[c]), c)) for _, v in kept]
    for _ in range(rounds):
        label = assign()
        for c in range(len(means)):
            mine = [v for (_, v), l in zip(kept, label) if l == c]
            if mine:
                means[c] = [sum(x) // len(mine) for x in zip(*mine)]
    label = assign()
    distance = [square(v, means[c]) for (_, v), c in zip(kept, label)]
    of = lambda c: sum(d for d, l in zip(distance, label) if l == c)
    digest = lambda c: hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest()
    small = lambda n: n if n < 1 << 63 else None
    return [(i, c, small(d), small(of(c)), small(sum(distance)), digest(c)) for (i, _), c, d in zip(kept, label, distance)]


def vectors(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(7)]
    return [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 7]]) for i in range(n)]


def check(spark, rows, centroids=5):
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found = clusters.clustered(frame, centroids=centroids).collect()
    key = lambda r: tuple((v is None, v or 0) for v in r[:3])
    assert sorted(map(tuple, found), key=key) == sorted(plain(rows, centroids, 5), key=key)


def test_clusters_match_a_plain_version(spark):
    rows = vectors(300, 3)
    odd = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [None] + [1.0] * 63), (1004, [math.nan] * 64),
           (1005, [math.inf] + [0.0] * 63), (1006, [0.0] * 64), (1007, [0.0] * 64), (None, rows[5][1])]
    check(spark, rows + odd)
    check(spark, [(i, [round(4 * x) / 256 for x in v]) for i, v in rows])      # many ties
    check(spark, rows[:3])
    check(spark, odd[:5])


def test_components_beyond_64_bits(spark):
    check(spark, [*vectors(20, 4), (50, [1e5] * 64), (51, [-1e5] * 64), (52, [1e12] + [0.0] * 63)], 3)


def test_transform_keeps_distances_and_is_undone():
    values = np.random.default_rng(1).integers(-500, 500, (20, 64))
    changed = clusters.transform(values)
    assert ((changed[0] - changed[1:]) ** 2).sum(1).tolist() == (64 * ((values[0] - values[1:]) ** 2).sum(1)).tolist()
    assert (clusters._restored(changed) == values).all()
    assert (changed[:, 0] == values.sum(1)).all() and (changed[:, 1] == values[:, :32].sum(1) - values[:, 32:].sum(1)).all()
