"""Connected components against a plain search."""

import random

from cdmflow.llm.tables import components


def _expected(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for node in sorted(near):
        waiting = [node] if node not in root else []
        while waiting:
            at = waiting.pop()
            if at not in root:
                root[at] = node
                waiting.extend(near[at])
    return root


def test_components_over_one_and_many_partitions(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(-40, 60)]
    edges = chain + [(rng.randrange(100, 700), rng.randrange(100, 700)) for _ in range(350)] + [(5, 5), (5, 6)]
    expected = _expected([e for e in edges if e[0] != e[1]])
    rows = spark.createDataFrame(edges, "a long, b long")
    for edges_per_task in (30, 200, 1000):
        found = components(rows, edges_per_task).collect()
        assert {r.node: r.root for r in found} == expected
        assert len(found) == len(expected)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
