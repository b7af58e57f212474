"""Scores texts by how well a model of byte contexts predicts them.

Prediction by partial matching: a byte is predicted from the longest context
before it that training texts contain. If that context never had this byte, the
model pays for an escape and tries the next shorter one, where bytes that the
longer context had are excluded. Counts come from all training texts.

The model is never in one place. Contexts that end in the same two bytes form a
part of it, which needs nothing of the others but the counts of single bytes
and pairs. Documents are scored in blocks: each part of the model prices the
distinct grams of every block, and the blocks look their bytes up in these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import stored
from cdmflow.llm.words import chunks, mix, split_words

ORDER = 5
# So many of the most frequent words are sent to every task; the others are joined.
COMMON_WORDS = 500_000
END_OF_TEXT = -1
# Characters of text whose distinct grams a task holds at a time.
BLOCK_SIZE = 8_000_000
# Bytes of text for each part of the model.
PART_SIZE = 16_000_000
LEAST_PARTS = 16


def plain_bytes(texts: list[str | None], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, A-Z in lower case and words one space apart.

    A line break ends every text, and ``order`` of them stand before it as its
    first context. Also returns where each text begins, after those.
    """
    parts = [b"\n" * order + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes + order


def grams(data: np.ndarray, begin: np.ndarray, order: int) -> np.ndarray:
    """Each byte of the texts with its context, as one number."""
    keys = data.astype(np.uint64)
    for back in range(1, order + 1):
        keys[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    inside = np.ones(len(data), bool)
    inside[(begin[:, None] - np.arange(1, order + 1)).ravel()] = False
    return keys[inside]


class Lookup:
    """Finds numbers in a fixed set, many at a time, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, (2 * len(keys)).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.keys = np.append(keys, np.uint64(0))
        left, place = np.arange(len(keys), dtype=np.int32), self._place(keys)
        while len(left):
            free = self.slots[place] < 0
            self.slots[place[free]] = left[free]
            again = self.slots[place] != left
            left, place = left[again], (place[again] + 1) % len(self.slots)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key in the set, or -1."""
        place = self._place(keys)
        out = self.slots[place]
        left = np.flatnonzero((self.keys[out] != keys) & (out >= 0))
        while len(left):
            place[left] = (place[left] + 1) % len(self.slots)
            found = self.slots[place[left]]
            out[left] = found
            left = left[(self.keys[found] != keys[left]) & (found >= 0)]
        return out


class Contexts(NamedTuple):
    """One length of context: what its bytes and escapes cost, as log10 probabilities."""
    grams: Lookup           # context and byte
    byte: np.ndarray        # log10 of each gram's count
    contexts: Lookup
    total: np.ndarray       # log10 of a context's counts and escapes
    escape: np.ndarray
    shorter: np.ndarray     # the same two for the next shorter context without this one's bytes
    shorter_escape: np.ndarray


class PartialMatching:
    """The context trie, one table for each length of context.

    If ``keys`` are only a part of all grams, ``pairs`` has the sorted grams of
    one byte of context from all texts, and their counts.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int = ORDER,
                 pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.order, self.levels = order, []
        if not len(keys if pairs is None else pairs[0]):
            return
        with np.errstate(divide="ignore", invalid="ignore"):
            for length in range(order, -1, -1):
                owner, at = np.unique(keys >> np.uint64(8), return_inverse=True)
                total, kinds = np.bincount(at, counts), np.bincount(at)
                mask = np.uint64((1 << 8 * length) - 1)
                if length == 2 and pairs is not None:
                    up, up_counts = pairs
                    up_at = np.searchsorted(up, keys & mask)
                else:
                    up, up_at = np.unique(keys & mask, return_inverse=True)
                    up_counts = np.bincount(up_at, counts)
                if length:
                    # Counts of the shorter context, less those of bytes seen here.
                    above, above_at = np.unique(up >> np.uint64(8), return_inverse=True)
                    place = np.searchsorted(above, owner & (mask >> np.uint64(8)))
                    rest = np.bincount(above_at, up_counts)[place] - np.bincount(at, up_counts[up_at])
                    kinds_left = np.bincount(above_at)[place] - kinds
                else:
                    rest, kinds_left = np.zeros(1), 256.0 - kinds
                # One more entry stands for contexts that were never seen.
                self.levels.append(Contexts(Lookup(keys), np.log10(counts), Lookup(owner), *(np.append(x, 0.0) for x in (
                    np.log10(total + kinds), np.log10(kinds / (total + kinds)), np.log10(rest + kinds_left),
                    np.where(rest > 0, np.log10(kinds_left) - np.log10(rest + kinds_left), 0.0)))))
                keys, counts = up, up_counts

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after its context."""
        if not self.levels:
            return np.full(len(keys), -np.log10(256))
        out = np.zeros(len(keys))
        left, above = np.arange(len(keys)), None
        for level in self.levels:
            now = keys[left]
            found = level.grams.find(now)
            hit = found >= 0
            # Where a longer context was left by an escape, its bytes are excluded here.
            context = level.contexts.find(now >> np.uint64(8))
            total, escape = level.total[context], level.escape[context]
            if above is not None:
                excluded = above[1] >= 0
                total = np.where(excluded, above[0].shorter[above[1]], total)
                escape = np.where(excluded, above[0].shorter_escape[above[1]], escape)
            out[left[hit]] += level.byte[found[hit]] - total[hit]
            miss = ~hit
            out[left[miss]] += np.where(context[miss] >= 0, escape[miss], 0.0)
            left, above = left[miss], (level, context[miss])
            if not len(left):
                return out
            keys = keys & np.uint64((1 << 8 * (self.order - self.levels.index(level))) - 1)
        # Bytes that training texts never had share what is left evenly.
        out[left] -= np.where(above[1] >= 0, above[0].shorter[above[1]], np.log10(256))
        return out


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, n = np.concatenate(keys), np.concatenate(counts)
    # Millions of grams at a time: each array goes as soon as the next one is made.
    order = np.argsort(found)
    found, n = found[order], n[order]
    del order
    begin = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    return found[begin], np.add.reduceat(n, begin).astype(np.int64, copy=False) if len(begin) else n.astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Values of eight bytes, first all their first bytes, then all second ones: files and shuffles compress these well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _arrays(packed: pd.Series, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for x in packed]


def in_blocks(docs: DataFrame) -> DataFrame:
    """``row``, ``id`` and ``text`` with a ``block``, the first row of about ``BLOCK_SIZE`` characters."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = None, 0
        for batch in batches:
            blocks = []
            for row, text in zip(batch["row"].tolist(), batch["text"].tolist()):
                if block is None or size >= BLOCK_SIZE:
                    block, size = row, 0
                size += len(text or "") + 1
                blocks.append(block)
            yield batch.assign(block=blocks)
    return docs.mapInPandas(run, "row long, id long, text string, block long")


def count_grams(texts: DataFrame, order: int, parts: int) -> DataFrame:
    """How often each byte follows each context in the texts of a block.

    One row for each block and part of the model, with its grams and their
    counts as packed arrays. A block may have several such rows.
    """
    # Contexts that end in the same two bytes belong to the same part.
    part_of = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(parts)).astype(np.int32)

    def packed(block: int, found: list) -> Iterator[pd.DataFrame]:
        keys, counts = _summed(*zip(*found))
        found.clear()
        part = part_of[keys >> np.uint64(8) & np.uint64(0xFFFF)]
        by_part = np.argsort(part, kind="stable")
        part, keys, counts = part[by_part], keys[by_part], counts[by_part]
        del by_part
        held, begin = np.unique(part, return_index=True)
        slices = [slice(*ends) for ends in zip(begin, [*begin[1:], len(part)])]
        # A few parts at a time, as packing copies them.
        for i in range(0, len(held), 4):
            yield pd.DataFrame({"block": block, "part": held[i:i + 4].astype(np.int64), "grams": [_packed(keys[x]) for x in slices[i:i + 4]],
                                "counts": [_packed(counts[x]) for x in slices[i:i + 4]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size, found = None, 0, []
        for batch in batches:
            for owner, rows in batch.groupby("block", sort=False)["text"]:
                rows = rows.tolist()
                for part in chunks(rows):
                    # Summed up before repeats take more room than the distinct grams so far.
                    if found and size >= min(BLOCK_SIZE, BLOCK_SIZE // 4 + 2 * len(found[0][0])):
                        found = [_summed(*zip(*found))]
                        size = len(found[0][0])
                    # Half a block of distinct grams is all that a task keeps.
                    if found and (owner != block or size >= BLOCK_SIZE // 2 and len(found) == 1):
                        yield from packed(block, found)
                        size, found = 0, []
                    block = owner
                    data, begin = plain_bytes(rows[part], order)
                    found.append(np.unique(grams(data, begin, order), return_counts=True))
                    size += len(found[-1][0])
        if found:
            yield from packed(block, found)
    return texts.select("block", "text").mapInPandas(run, "block long, part long, grams binary, counts binary")


def _pairs(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counts of each byte after one byte of context: 65,536 rows at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, counts = _summed([x & np.uint64(0xFFFF) for x in _arrays(batch["grams"], np.uint64)], _arrays(batch["counts"], np.int64))
            yield pd.DataFrame({"pair": keys.view(np.int64), "n": counts})
    pairs, counts = _gathered(counted.mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    return pairs.view(np.uint64), counts


def gram_prices(blocks: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 probability of each distinct gram of each block, as packed arrays."""
    size = sum(x.select(F.sum(F.octet_length("text"))).first()[0] or 0 for x in (blocks, training))
    # With less than two bytes of context there is little to divide.
    parts = max(LEAST_PARTS, size // PART_SIZE) if order > 1 else 1
    counted = stored(count_grams(training.withColumn("block", F.lit(0)), order, parts), "grams", "zstd")
    pairs = blocks.sparkSession.sparkContext.broadcast(_pairs(counted) if order > 1 else None)

    def price(wanted: pd.DataFrame, seen: pd.DataFrame) -> pd.DataFrame:
        model = PartialMatching(*_summed(_arrays(seen["grams"], np.uint64), _arrays(seen["counts"], np.int64)), order, pairs.value)
        return pd.DataFrame({"block": wanted["block"], "grams": wanted["grams"], "prices": [
            # Single precision: the other half of the bytes is zero and takes no room.
            _packed(model.log10(keys).astype(np.float32).astype(np.float64)) for keys in _arrays(wanted["grams"], np.uint64)]})

    return count_grams(blocks, order, parts).drop("counts").groupBy("part").cogroup(counted.groupBy("part")).applyInPandas(
        price, "block long, grams binary, prices binary")


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words with one end after them, and the text of each."""
    words = split_words(texts)
    text = np.concatenate([words.text_of_word(), np.arange(len(texts))])
    # The hash of a word is never the end's by more than chance.
    return np.append(words.hashes.view(np.int64), np.full(len(texts), END_OF_TEXT)), text


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (a hash) and ``n``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, found = batch["text"].tolist(), []
            for part in chunks(rows):
                word, n = np.unique(_tokens(rows[part])[0], return_counts=True)
                found.append(pd.Series(n, word))
            if found:
                found = pd.concat(found).groupby(level=0).sum()
                yield pd.DataFrame({"word": found.index, "n": found.to_numpy()})
    return texts.mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _gathered(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two long columns as arrays, ordered by the first; tasks pack them to spare the driver row objects."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({c: [batch[c].to_numpy(np.int64).tobytes()] for c in batch})
    names = rows.columns
    parts = rows.mapInPandas(pack, ", ".join(f"{c} binary" for c in names)).collect()
    keys, values = (np.frombuffer(b"".join(bytes(p[c]) for p in parts), np.int64) for c in names)
    order = np.argsort(keys)
    return keys[order], values[order]


def _common(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words with their counts, at most ``most``, in hash order."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    held, least = 0, None
    for row in sizes.toLocalIterator():
        held += row.words
        if held > most:
            break
        least = row.n
    return _gathered(words.where(F.col("n") >= least if least else F.lit(False)))


def scored_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     order: int = ORDER, common_words: int = COMMON_WORDS) -> DataFrame:
    """One row per document with its probability under two models of the training texts.

    ``score`` is the log10 probability of the text (words one space apart, A-Z
    in lower case, and its end) under the context model. ``base_score`` is that
    of its words alone, each by its frequency with one added; ``n_tokens``
    counts them with the end, ``n_known`` those that training texts have, and
    ``train_tokens`` all of the training texts'. A null text is an empty one,
    and repeated rows are scored one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    training = training.select(F.col(text_col).alias("text"))
    words = stored(count_words(training), "words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = spark.sparkContext.broadcast(_common(words, common_words))

    def score(batch: pd.DataFrame, priced: pd.DataFrame) -> pd.DataFrame:
        place_of = Lookup(np.concatenate([np.zeros(0, np.uint64), *_arrays(priced["grams"], np.uint64)]))
        prices = np.concatenate([np.zeros(0), *_arrays(priced["prices"], np.float64)])
        names, logs = common.value[0], np.append(np.log10(common.value[1] + 1), 0.0)
        texts, out = batch["text"].tolist(), []
        for part in chunks(texts):
            size = part.stop - part.start
            data, begin = plain_bytes(texts[part], order)
            score = np.add.reduceat(prices[place_of.find(grams(data, begin, order))], begin - order * np.arange(1, size + 1))
            tokens, text = _tokens(texts[part])
            kinds_here, at = np.unique(tokens, return_inverse=True)
            place = np.searchsorted(names, kinds_here)
            found = np.append(names, 0)[place] == kinds_here
            found &= place < len(names)
            value, known = np.where(found, logs[place], 0.0)[at], found[at]
            rare = np.flatnonzero(~known)
            rare = rare[np.argsort(text[rare], kind="stable")]
            out.append(pd.DataFrame({
                "row": batch["row"].iloc[part].to_numpy(), "id": batch["id"].iloc[part].to_numpy(), "score": score,
                "n_tokens": np.bincount(text, minlength=size), "known": np.bincount(text[known], minlength=size),
                "logs": np.bincount(text, value, minlength=size),
                "rare": np.split(tokens[rare], np.searchsorted(text[rare], np.arange(1, size)))}))
        return pd.concat(out)

    blocks = stored(in_blocks(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                          F.col(text_col).alias("text"))), "blocks", "zstd")
    rows = blocks.groupBy("block").cogroup(gram_prices(blocks, training, order).groupBy("block")).applyInPandas(
        score, "row long, id long, score double, n_tokens long, known long, logs double, rare array<long>")
    own = ["row", "id", "score", "n_tokens", "known", "logs"]
    # Words beyond the common ones get their counts by a join.
    rare = rows.select(*own, F.explode_outer("rare").alias("word")).join(words, "word", "left").groupBy(*own).agg(
        F.count("n").alias("more"), F.sum(F.when(F.col("n").isNotNull(), F.log10(F.col("n") + 1))).alias("more_logs"))
    return rare.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        "score")
