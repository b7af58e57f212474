"""Marks toxic words with a conditional random field and rates documents by them.

Labels are known per document only. Words, and the ways words begin, that
occur almost only in toxic documents mark the toxic tokens of these documents;
a linear-chain model learns from them what toxic tokens and their neighbours
look like. Forward and backward sums give each token's probability, from which
come a document's score and the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import balanced_sample
from cdmflow.llm.words import NOT_WORD, Words, chunks, hash_ranges, split_words

TABLE_BITS = 20
# Besides the whole word, its first bytes are features.
BEGINNINGS = (4, 5, 6)
SAMPLE_PER_LABEL = 1200
# A marker is so many times likelier in toxic documents than in others.
LEAST_RATIO = 15.0
BLOCK, MARGIN = 128, 16
TOXIC_FROM = 0.3
# A token's log-odds before any feature speaks.
BIAS = -4.0


class Model(NamedTuple):
    """Feature weights for the toxic state lie in a table by the upper bits of
    their hash, with the lower bits beside them; any other feature weighs nothing."""
    tags: np.ndarray
    weights: np.ndarray
    moves: np.ndarray     # 2 x 2: from one state to the next
    rating: np.ndarray    # of a document: bias, strongest token, expected toxic tokens


def features(words: Words) -> np.ndarray:
    """Hashes of the features, one row per word."""
    size = words.end - words.start
    columns = [words.hashes] + [
        np.where(size > n, hash_ranges(words.sums, words.start, words.start + np.minimum(size, n)) + np.uint64(n), words.hashes)
        for n in BEGINNINGS]
    return np.stack(columns, axis=1)


def _table(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest feature of each place in the table."""
    order = np.argsort(np.abs(weights))
    place = (hashes[order] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    tags, values = np.zeros(1 << TABLE_BITS, np.uint32), np.zeros(1 << TABLE_BITS, np.float32)
    tags[place], values[place] = hashes[order].astype(np.uint32), weights[order]
    return tags, values


def _odds(model: Model, words: Words) -> np.ndarray:
    hashes = features(words)
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (model.weights[place] * (model.tags[place] == hashes.astype(np.uint32))).sum(axis=1, dtype=np.float64) + BIAS


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into blocks of words with margins, one column each.

    Returns the word at each place, whether the place is inside the text, and
    whether the column answers for it. Margins let distant words have no say.
    """
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    text = np.repeat(np.arange(len(counts)), blocks)
    begin = first[text] + BLOCK * (np.arange(len(text)) - (np.cumsum(blocks) - blocks)[text])
    at = begin + np.arange(-MARGIN, BLOCK + MARGIN)[:, None]
    inside = (at >= first[text]) & (at < first[text + 1])
    own = inside & (at >= begin) & (at < begin + BLOCK)
    return np.clip(at, 0, max(first[-1] - 1, 0)), inside, own


def marginals(odds: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward sums over columns of tokens.

    ``odds`` is each token's own log-odds of being toxic. Texts begin in the
    clean state. Returns each token's probability of being toxic, and the
    expected number of moves between states.
    """
    steps, n = odds.shape
    own, go = np.exp(np.clip(odds, -30, 30)), np.exp(moves)
    forward, backward = np.zeros((steps, n)), np.full((steps, n), 0.5)
    before = np.zeros(n)
    for t in range(steps):
        toxic = ((1 - before) * go[0, 1] + before * go[1, 1]) * own[t]
        clean = (1 - before) * go[0, 0] + before * go[1, 0]
        before = forward[t] = np.where(inside[t], toxic / (toxic + clean), 0.0)
    for t in range(steps - 2, -1, -1):
        toxic_next, clean_next = backward[t + 1] * own[t + 1], 1 - backward[t + 1]
        toxic = go[1, 1] * toxic_next + go[1, 0] * clean_next
        clean = go[0, 1] * toxic_next + go[0, 0] * clean_next
        backward[t] = np.where(inside[t + 1], toxic / (toxic + clean), 0.5)
    toxic = forward * backward
    found = toxic / (toxic + (1 - forward) * (1 - backward))
    # Pairs of neighbours: what came before, the move, and what follows.
    a, b = forward[:-1], backward[1:] * own[1:]
    pairs = np.stack([(1 - a) * go[0, 0] * (1 - backward[1:]), (1 - a) * go[0, 1] * b,
                      a * go[1, 0] * (1 - backward[1:]), a * go[1, 1] * b])
    both = inside[1:] & inside[:-1]
    return found, (pairs / pairs.sum(axis=0) * both).sum(axis=(1, 2)).reshape(2, 2)


def token_labels(found: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the tokens of toxic texts that have a feature of toxic texts.

    A feature counts if it prefers toxic texts more than the luckiest of all
    features would by chance. What only copies of one text have always has the
    same neighbour, so a feature is in as many toxic texts as it has neighbours there.
    """
    size, n = int(found.max(initial=0)) + 1, len(toxic)
    marker = np.zeros(size, bool)
    for column in found.T:
        once = np.unique(column.astype(np.int64) * n + text)
        clean, bad = (np.bincount(once[toxic[once % n] == kind] // n, minlength=size) for kind in (0, 1))
        pairs = np.unique(column[:-1][toxic[text[:-1]] == 1].astype(np.int64) * size + found[1:, 0][toxic[text[:-1]] == 1])
        bad = np.minimum(bad, np.bincount(pairs // size, minlength=size))
        share, rate = toxic.mean(), np.clip(bad / np.maximum(clean + bad, 1), 1e-9, 1 - 1e-9)
        surprise = bad * np.log(rate / share) + clean * np.log((1 - rate) / (1 - share))
        ratio = (bad + 0.5) / toxic.sum() / ((clean + 0.5) / (1 - toxic).sum())
        marker |= (surprise >= np.log((clean + bad > 0).sum() + 1)) & (ratio >= LEAST_RATIO)
    return marker[found].any(axis=1) & (toxic[text] == 1)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 40) -> Model:
    """Maximises the likelihood of the marked tokens, then fits the rating of documents."""
    parts = [split_words(texts[part], NOT_WORD) for part in chunks(texts)]
    names, hashed = np.unique(np.concatenate([features(p) for p in parts]), return_inverse=True)
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p.first) for p in parts])))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    labels = token_labels(hashed, text, toxic)
    # Clean stretches teach little, so only the blocks around marked tokens and a tenth of the others are used.
    at, inside, own = _blocks(first)
    use = (labels[at] & inside).any(axis=0) | (np.arange(at.shape[1]) % 10 == 0)
    at, inside = at[:, use], inside[:, use]
    goal, used = labels[at] & inside, hashed[at[inside]]
    both = inside[1:] & inside[:-1]
    seen = np.array([[(both & (goal[:-1] == a) & (goal[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_m = np.full_like(weights, 1.0), np.ones((2, 2))
    for _ in range(rounds):
        odds = np.full(at.shape, -30.0)
        odds[inside] = weights[used].sum(axis=1) + BIAS
        found, expected = marginals(odds, inside, moves)
        slope = np.bincount(used.ravel(), np.repeat((goal - found)[inside], used.shape[1]), minlength=len(weights)) - 0.01 * weights
        move = seen - expected - 0.01 * moves
        speed_w, speed_m = speed_w + slope ** 2, speed_m + move ** 2
        weights, moves = weights + slope / np.sqrt(speed_w), moves + 0.5 * move / np.sqrt(speed_m)
    model = Model(*_table(names, weights), moves, np.zeros(3))
    strongest, expected = np.concatenate([document_signs(p, token_chances(model, p)) for p in parts]).T
    signs = np.stack([np.ones(len(texts)), strongest, np.log1p(expected)], axis=1)
    rating = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-signs @ rating))
        curve = (signs * (p * (1 - p))[:, None]).T @ signs + 0.1 * np.eye(3)
        rating = rating + np.linalg.solve(curve, signs.T @ (toxic - p) - 0.1 * rating)
    return model._replace(rating=rating)


def token_chances(model: Model, words: Words) -> np.ndarray:
    """Each word's probability of being toxic."""
    out = np.zeros(len(words.hashes))
    if len(out):
        own_odds = _odds(model, words)
        at, inside, own = _blocks(words.first)
        for begin in range(0, at.shape[1], 512):
            some = slice(begin, begin + 512)
            found, _ = marginals(np.where(inside[:, some], own_odds[at[:, some]], -30.0), inside[:, some], model.moves)
            out[at[:, some][own[:, some]]] = found[own[:, some]]
    return out


def document_signs(words: Words, chances: np.ndarray) -> np.ndarray:
    """Per text: the strongest token and the expected number of toxic ones."""
    text, n = words.text_of_word(), len(words.first) - 1
    strongest = np.zeros(n)
    np.maximum.at(strongest, text, chances)
    return np.stack([strongest, np.bincount(text, chances, minlength=n)], axis=1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Learns from the whole texts of at most ``per_label`` ids of each label.

    ``labels`` has the id and 0 or 1; of rows that repeat an id, the highest counts.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    # Ids are chosen first, so that no other text is moved; of rows that repeat an id, the first text in order counts.
    ids = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"))
    chosen = balanced_sample(known.join(ids, "id", "left_semi").select("id", "label"), per_label)
    if not chosen:
        return Model(*_table(np.zeros(0, np.uint64), np.zeros(0)), np.zeros((2, 2)), np.array([-3.0, 0, 0]))
    few = F.broadcast(docs.sparkSession.createDataFrame([(r.id, r.label) for r in chosen], known.schema))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull()).join(few, "id")
    sample = texts.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy(F.xxhash64("id"), "id").collect()
    if len({r.label for r in sample}) < 2:
        return Model(*_table(np.zeros(0, np.uint64), np.zeros(0)), np.zeros((2, 2)), np.array([-3.0, 0, 0]))
    return fit([r.text for r in sample], np.array([r.label for r in sample]))


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All documents with ``toxic_score`` (0 to 1) and ``toxic_spans``.

    Spans are begin and end, in characters, of words likelier toxic than not.
    Null and empty texts have the score of a text without toxic words.
    Columns of these two names are replaced.
    """
    # Sent once to each executor: eight bytes for each of the 2 ** TABLE_BITS places.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<array<int>>")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, scores, spans = batch.tolist(), [np.zeros(0)], []
            for part in chunks(texts):
                words = split_words(texts[part], NOT_WORD)
                chances = token_chances(shared.value, words)
                strongest, expected = document_signs(words, chances).T
                bias, *factors = shared.value.rating
                scores.append(1 / (1 + np.exp(-(bias + factors[0] * strongest + factors[1] * np.log1p(expected)))))
                spans += _spans(words, chances, part.stop - part.start)
            yield pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    return docs.withColumn("_toxic", rate(F.col(text_col))).withColumns(
        {"toxic_score": F.col("_toxic.score"), "toxic_spans": F.col("_toxic.spans")}).drop("_toxic")


def _spans(words: Words, chances: np.ndarray, n: int) -> list[list[list[int]]]:
    out: list[list[list[int]]] = [[] for _ in range(n)]
    found = np.flatnonzero(chances > 0.5)
    if len(found):
        # Bytes that begin a character; texts follow each other with a line break between.
        characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        text = np.searchsorted(words.first, found, side="right") - 1
        begin = words.texts_begin[text]
        for t, a, b in zip(text.tolist(), (characters[words.start[found]] - characters[begin]).tolist(),
                           (characters[words.end[found]] - characters[begin]).tolist()):
            out[t].append([a, b])
    return out
