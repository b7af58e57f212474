"""Near copies by signatures, and large families of copies, against comparing all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from cdmflow.llm import signatures, similar_sets

DOCUMENT = "doc_id long, text string, component_id string, size string"


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0d]+", lower) if w]


def all_pairs(rows: list[tuple[int | None, str | None]], width: int, percent: int) -> list[tuple[int, int | None]]:
    """Each row's set size and the smallest id that links lead to."""
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = [min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group]
    return [(len(s), i) for s, i in zip(sets, least)]


def copies(rng: random.Random, base: list[str], n: int, most: int, variants: int) -> list[str]:
    """Made-up copies of a text; few different words take the changed places, so copies share some changes."""
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(most + 1)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(variants)}"
        out.append(" ".join(words[rng.randrange(4):]))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one", "ONE", "One  TWO\x0bthree", "é É ß", "a" * 5000, "same " * 9, "!!! ???", None]
    texts += copies(rng, prose(120), 90, 8, 3)          # more than a short list holds, many just below the threshold
    texts += copies(rng, prose(60), 12, 3, 50)
    passage = " ".join(prose(60))
    texts += [f"{' '.join(prose(rng.randrange(5, 40)))} {passage}" for _ in range(40)]
    chain = prose(100)                                  # each links only to the next
    texts += [" ".join(chain[8 * k:8 * k + 100] + prose(8 * k)) for k in range(5)]
    out = list(enumerate(texts))
    rng.shuffle(out)
    out += [(None, texts[20]), (None, "alone and without id"), out[3], (500, "twice the same id"), (500, texts[110])]
    return out


def test_near_copies_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENT)
    found = signatures.near_copies(docs).collect()
    expected = [(i, size, least if size else i, i == least if size else True)
                for (i, _), (size, least) in zip(rows, all_pairs(rows, 4, 80))]
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_similar_documents_match_all_pairs_in_large_families(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENT)
    found = similar_sets.similar_documents(docs).collect()
    expected = [(i, size, least if size else i) for (i, _), (size, least) in zip(rows, all_pairs(rows, 5, 75))]
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_documents_link_through_one_without_id(spark):
    words = [f"w{k}" for k in range(200)]
    texts = [(1, " ".join(words)), (None, " ".join(words[20:] + ["x"] * 20)), (2, " ".join(words[40:] + ["x"] * 20 + ["y"] * 20))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar_sets.similar_documents(docs).collect()} == {(1, 1), (None, 1), (2, 1)}


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "a b c d e f"), (2, "g h i j k l")]])
def test_tables_without_copies(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in signatures.near_copies(docs).collect()} == {(i, i, True) for i, _ in texts}
