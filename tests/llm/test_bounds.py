"""What the corpus operators hold at a time, and how many rows they pass on, stays small."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from cdmflow.llm import prediction, similar_sets


def test_summing_grams_takes_little_more_than_their_size():
    keys = [np.arange(i, 2_000_000, 2, dtype=np.uint64) for i in (0, 1, 0, 1)]
    counts = [np.full(1_000_000, n, np.int64) for n in (1, 2, 3, 4)]
    tracemalloc.start()
    found, n = prediction._summed(keys, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * sum(x.nbytes for x in keys + counts)
    assert found.tolist() == list(range(2_000_000))
    assert n[:4].tolist() == [4, 6, 4, 6]


def test_counts_of_shared_shingles_are_packed_by_key_range():
    texts = [" ".join(f"w{i}" for i in range(400)) + f" end{n}" for n in range(100)]
    # A chunk holds its own copies' counts, so every text comes alone.
    alone = (pd.DataFrame({"id": [n], "text_key": [n], "text": [t]}) for n, t in enumerate(texts))
    dealt = pd.concat(similar_sets._deal(5, 50)(alone))
    counts = pd.concat(similar_sets._count_shared(1)(rows) for _, rows in dealt.groupby("range"))
    assert len(counts) <= len(texts) + 50
    documents = counts[counts["part"].isna()]
    totals = similar_sets._total(counts[counts["part"].notna()])
    both = documents.merge(totals, on="set")
    assert len(both) == 100
    # All but the last run of each text are shared.
    assert (both["sampled"] - both["shared_y"]).between(0, 1).all()
