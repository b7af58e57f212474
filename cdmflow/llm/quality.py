"""Rates documents from heuristics that disagree, without labels.

Several heuristics call a text good or bad, or abstain. How often each pattern
of votes occurs is enough to estimate, by expectation maximisation, how
accurate each heuristic is. The estimated labels of a sample then train a
linear scorer on hashed features, which rates every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.words import chunks, mix, shingles, split_words

BUCKETS = 1024
SAMPLE_ROWS = 4000
KEEP_FROM = 0.5

# From which value on a measure speaks against a text.
HEURISTICS = {
    "symbols": 0.04,       # bytes that are symbols other than common punctuation
    "capitals": 0.35,      # letters that are capitals
    "repeats": 0.40,       # runs of three words that came before in the text
    "stutter": 0.15,       # words that repeat the one before
    "word_length": 6.8,    # bytes per word; short texts vary too much to tell
    "loose_marks": 0.12,   # words without any letter or digit
    "exclaims": 0.20,      # exclamation marks per word
}
# A text of so many words with every measure under half its bound gets a vote for it.
PLAIN_WORDS = 20
_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE, _MARK, _EXCLAIM, _SYMBOL = range(8)


def _classes() -> np.ndarray:
    """The class of each byte; symbols are told apart in eight further classes."""
    classes = np.array([_SYMBOL + 1 + b % 8 for b in range(256)], np.uint16)
    for kind, members in ((_LETTER, [*range(97, 123), *range(128, 256)]), (_CAPITAL, range(65, 91)), (_DIGIT, range(48, 58)),
                          (_SPACE, b" \t\r\x0b\x0c"), (_LINE, b"\n"), (_MARK, b".,;:'\"?()-"), (_EXCLAIM, b"!")):
        classes[list(members)] = kind
    return classes


CLASSES = _classes()
# Runs of three classes, hashed to buckets.
BUCKET_OF = (mix(np.arange(1 << 12, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def measures(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row per text with the measures of ``HEURISTICS``, and the numbers of words."""
    words = split_words(texts)
    classes, count, n = CLASSES[words.data], np.diff(words.first), len(texts)
    begin, stop = _bounds(texts)
    of_word = words.text_of_word()

    def total(mask: np.ndarray) -> np.ndarray:
        seen = np.append(0, np.cumsum(mask, dtype=np.int64))
        return seen[stop] - seen[begin]

    capital = total(classes == _CAPITAL)
    runs, text = shingles(words, 3)
    keys = runs + mix(text.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][np.diff(keys[order]) == 0]
    stutter = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    spoken = np.append(0, np.cumsum(classes <= _DIGIT, dtype=np.int32))
    parts = {
        "symbols": total(classes >= _SYMBOL) / np.maximum(stop - begin, 1),
        "capitals": capital / np.maximum(capital + total(classes == _LETTER), 1),
        "repeats": np.bincount(text[again], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1),
        "stutter": np.bincount(of_word[1:][stutter], minlength=n) / np.maximum(count, 1),
        "word_length": np.bincount(of_word, words.end - words.start, minlength=n) * (count >= PLAIN_WORDS) / np.maximum(count, 1),
        "loose_marks": np.bincount(of_word[spoken[words.end] == spoken[words.start]], minlength=n) / np.maximum(count, 1),
        "exclaims": total(classes == _EXCLAIM) / np.maximum(count, 1),
    }
    return np.stack([parts[name] for name in HEURISTICS], axis=1), count


def _bounds(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends in the bytes of all."""
    sizes = np.array([len((t or "").encode()) for t in texts], np.int64)
    stop = np.cumsum(sizes + 1) - 1
    return stop - sizes, stop


def features(texts: list[str | None], values: np.ndarray) -> np.ndarray:
    """Hashed features: runs of three byte classes, and the range each measure falls in."""
    begin, stop = _bounds(texts)
    classes = CLASSES[np.frombuffer("\n".join(t or "" for t in texts).encode() + b"\n", np.uint8)]
    code = classes.copy()
    code[1:] |= classes[:-1] << np.uint16(4)
    code[2:] |= classes[:-2] << np.uint16(8)
    place = BUCKET_OF[code]
    place += np.repeat(np.arange(len(texts)) * BUCKETS, stop - begin + 1)
    hashed = np.bincount(place, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    out = np.sqrt(hashed / (stop - begin + 1)[:, None]).astype(np.float32)
    step = np.minimum(values / list(HEURISTICS.values()) * 2, 3).astype(np.uint64)
    slots = mix((np.arange(values.shape[1], dtype=np.uint64) + np.uint64(1)) * np.uint64(1 << 20) + step) % np.uint64(BUCKETS)
    np.add.at(out, (np.arange(len(texts))[:, None], slots.astype(np.int64)), np.float32(0.5))
    return out


def votes(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """-1 against a text, 1 for it, 0 abstains; the last column is the vote for plain texts."""
    bounds = np.array(list(HEURISTICS.values()))
    plain = (values < [b if name == "word_length" else b / 2 for name, b in HEURISTICS.items()]).all(axis=1) & (words >= PLAIN_WORDS)
    return np.column_stack([-(values >= bounds).astype(int), plain.astype(int)])


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            found, counts = np.unique(votes(*measures(texts[part])), axis=0, return_counts=True)
            yield pd.DataFrame({"votes": [v.astype(np.int32) for v in found], "texts": counts})


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Expectation maximisation over vote patterns.

    Returns the share of good texts, and how often each heuristic is right when
    it votes. It starts from the majority of the votes.
    """
    good = np.clip(0.5 + patterns.sum(axis=1) / 2, 0.1, 0.9)
    for _ in range(rounds):
        share = (counts @ good + 1) / (counts.sum() + 2)
        right = np.where(patterns > 0, good[:, None], 1 - good[:, None]) * (patterns != 0)
        # As if each heuristic had been right in four of five votes before.
        accuracy = (counts @ right + 4) / (counts @ (patterns != 0) + 5)
        good = posterior(patterns, share, accuracy)
    return share, accuracy


def posterior(patterns: np.ndarray, share: float, accuracy: np.ndarray) -> np.ndarray:
    """How likely a text with these votes is good."""
    odds = patterns @ np.log(accuracy / (1 - accuracy)) + np.log(share / (1 - share))
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_scorer(rows: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 4.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; bad and good texts weigh the same in total."""
    labels = labels.astype(np.float32)
    weight = labels / max(labels.sum(), 1e-6) + (1 - labels) / max((1 - labels).sum(), 1e-6)
    weight /= weight.sum()
    w, b, pace_w, pace_b = np.zeros(rows.shape[1], np.float32), 0.0, np.zeros(rows.shape[1], np.float32), 0.0
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-(rows @ w + np.float32(b)))) - labels) * weight
        pace_w = np.float32(0.9) * pace_w + rows.T @ wrong
        pace_b = 0.9 * pace_b + float(wrong.sum())
        w, b = w - np.float32(rate) * pace_w, b - rate * pace_b
    return w, b


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS):
    """Fits the label model on all documents and the scorer on a sample.

    The sample holds at most ``sample_rows`` whole texts, those whose ids come first
    in hash order.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    found = (texts.mapInPandas(_patterns, "votes array<int>, texts long").groupBy("votes").agg(F.sum("texts").alias("texts"))
             .orderBy("votes").collect())
    # Twice the rate that would do on average, so that tasks send few texts more than are used.
    place, rate = F.xxhash64(id_col), 2 * sample_rows / max(sum(r.texts for r in found), 1)
    sample = (docs.where(F.col(text_col).isNotNull() & (F.pmod(place, F.lit(1_000_000)) / 1_000_000 < rate))
              .orderBy(place, text_col).limit(sample_rows).select(text_col).collect())
    if not sample:
        return np.zeros(BUCKETS, np.float32), 0.0
    model = label_model(np.array([r.votes for r in found]), np.array([r.texts for r in found], float))
    texts, labels, rows = [r[0] for r in sample], [], []
    for part in chunks(texts):
        values, words = measures(texts[part])
        labels.append(posterior(votes(values, words), *model))
        rows.append(features(texts[part], values))
    return fit_scorer(np.concatenate(rows), np.concatenate(labels))


def rated_documents(docs: DataFrame, model=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with ``quality_score`` (0 to 1) and ``quality_keep``.

    Null and empty texts score 0 and aren't kept. Columns of these two names
    are replaced; all others stay.
    """
    weights, bias = model or train(docs, id_col, text_col)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = batch.tolist(), []
            for part in chunks(texts):
                values, words = measures(texts[part])
                odds = (features(texts[part], values) @ weights).astype(float) + bias
                out.append(np.where(words > 0, 1 / (1 + np.exp(-odds)), 0.0))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("quality_score", score(F.col(text_col))).withColumn("quality_keep", F.col("quality_score") >= KEEP_FROM)


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents worth keeping, with their columns as they were."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rated_documents(rows, train(docs, id_col, text_col), "id", "text").where("quality_keep").select("row.*")
