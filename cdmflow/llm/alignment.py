"""Aligns the tokens that two tokenizers cut the same text into.

Each tokenizer gives a sparse 0/1 matrix with a row for each token and a column
for each byte of the text. The product of one matrix with the other's transpose
links the tokens that overlap. Where tokens of both end at the same byte, the text
falls into groups, and products with the groups' matrices give the links of all
tokens within one group. All matrices are in compressed row form.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.packing import tokenizer
from cdmflow.llm.tables import stored

BYTE_TOKENS = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# Texts are worked on in parts of about this many characters.
PART = 200_000
# The most frequent pairs of ids, whose counts all tasks get; the counts of others are joined.
FREQUENT = 1 << 18

_ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, "
            "pairs binary, times binary")
# Neither tokenizer has tokens that go on past a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def product(a_rows: np.ndarray, a_columns: np.ndarray, b_rows: np.ndarray, b_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the product of two sparse 0/1 matrices isn't zero, as row and column numbers.

    Row by row, the rows of B that A's row names are put together. Their columns
    must not descend, so equal ones are next to each other.
    """
    sizes = np.diff(b_rows)[a_columns]
    row = np.repeat(np.repeat(np.arange(len(a_rows) - 1), np.diff(a_rows)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(b_rows[a_columns], sizes)
    column = b_columns[at]
    new = np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[:len(row)]
    return row[new], column[new]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_TOKENS), encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        values = byte_values()
        ranks = {bytes(values[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a: tiktoken.Encoding = tokenizer(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text with a space before it, or None if a tokenizer doesn't keep its bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = " " + text
            a = self.a.encode_ordinary(whole)
            data = whole.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b)):
                yield np.array(a, np.int64), np.array(b, np.int64)
            else:
                yield None


def parts(text: str, limit: int = PART) -> list[str]:
    """Parts of a text that both tokenizers treat alone as they do within it; a space lies between them."""
    out, begin = [], 0
    while len(text) - begin > limit and (cut := _CUT.search(text, begin + limit)):
        out.append(text[begin:cut.start()])
        begin = cut.end()
    return [*out, text[begin:]]


def _digits(n: int) -> np.ndarray:
    """The decimal digits of all numbers below ``n``, each padded at its end."""
    return np.array([str(i) for i in range(n)], f"S{len(str(n)) + 1}").view(np.uint8).reshape(n, -1)


class Aligned:
    """The tokens of several texts (or parts), one after another, and their links."""

    def __init__(self, tokens: list[tuple[np.ndarray, np.ndarray]], sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.a, self.b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
        self.first_a, self.first_b = (np.cumsum([0, *(len(t[k]) for t in tokens)]) for k in (0, 1))
        size_a, size_b = sizes_a[self.a], sizes_b[self.b]
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        every = np.arange(end_a[-1] + 1)
        # Tokens by bytes, times bytes by tokens.
        self.link_a, self.link_b = product(np.append(0, end_a), every[:-1], every, np.repeat(np.arange(len(self.b)), size_b))
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        # The groups' matrices have one entry a token, so their products only need the groups' sizes.
        self.in_group_a, self.in_group_b = np.bincount(self.group_a), np.bincount(self.group_b)

    def written(self, digits: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as text, such as ``a1,a2|b1;a3|b2,b3;``, and where each text's part ends."""
        until_a, until_b = np.cumsum(self.in_group_a), np.cumsum(self.in_group_b)
        at_a = np.arange(len(self.a)) + (until_b - self.in_group_b)[self.group_a]
        at_b = np.arange(len(self.b)) + until_a[self.group_b]
        rows = np.empty((len(self.a) + len(self.b), digits.shape[1]), np.uint8)
        rows[at_a], rows[at_b] = digits[self.a], digits[self.b]
        size = (rows != 0).sum(axis=1)
        mark = np.full(len(rows), ord(","), np.uint8)
        mark[at_a[until_a - 1]], mark[at_b[until_b - 1]] = ord("|"), ord(";")
        rows[np.arange(len(rows)), size] = mark
        ends = np.append(0, np.cumsum(size + 1))
        return rows[rows != 0].tobytes(), ends[self.first_a + self.first_b]


def _align(folder: str, limit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = Tokenizers(folder)
        digits = _digits(max(len(both.sizes_a), len(both.sizes_b)))
        for batch in batches:
            found = [_Document() for _ in range(len(batch))]
            pieces = [(doc, part) for doc, text in zip(found, batch["text"]) if text for part in parts(text, limit)]
            begin = 0
            while begin < len(pieces):
                end, held = begin, 0
                while end < len(pieces) and (not held or held + len(pieces[end][1]) <= limit):
                    held += len(pieces[end][1])
                    end += 1
                _add(pieces[begin:end], both, digits)
                begin = end
            out = pd.DataFrame([d.result() for d in found], columns=[c.split()[0] for c in _ALIGNED.split(", ")[2:]])
            yield pd.concat([batch[["row"]].reset_index(drop=True), batch["id"].astype("Int64").reset_index(drop=True), out], axis=1)
    return run


class _Document:
    """What is known of one text after some of its parts."""

    def __init__(self):
        self.counts, self.groups, self.whole, self.pairs, self.waits = np.zeros(5, np.int64), hashlib.sha256(), True, [], False

    def add(self, counts: list[int], groups: bytes, pairs: np.ndarray) -> None:
        if self.waits:
            self.groups.update(b";")
        self.groups.update(groups)
        self.waits = True
        self.counts += counts
        self.pairs.append(pairs)

    def result(self) -> tuple:
        if not self.whole or not self.waits:
            return 0, 0, 0, 0, 0, "", b"", b""
        pairs, times = np.unique(np.concatenate(self.pairs), return_counts=True)
        return *self.counts.tolist(), self.groups.hexdigest(), pairs.tobytes(), times.astype(np.uint32).tobytes()


def _add(pieces: list[tuple[_Document, str]], both: Tokenizers, digits: np.ndarray) -> None:
    tokens = []
    for (doc, _), ids in zip(pieces, both.encode([p for _, p in pieces])):
        if ids is None:
            doc.whole = False
        else:
            tokens.append((doc, ids))
    if not tokens:
        return
    found = Aligned([ids for _, ids in tokens], both.sizes_a, both.sizes_b)
    groups, ends = found.written(digits)
    pairs = (found.a[found.link_a] << 16 | found.b[found.link_b]).astype(np.uint32)
    links = np.searchsorted(found.link_a, found.first_a)
    first = np.append(found.group_a, len(found.in_group_a))[found.first_a]
    shared = np.append(0, np.cumsum(found.in_group_a * found.in_group_b))
    for k, (doc, (a, b)) in enumerate(tokens):
        doc.add([len(a), len(b), first[k + 1] - first[k], links[k + 1] - links[k], shared[first[k + 1]] - shared[first[k]]],
                groups[ends[k]:ends[k + 1] - 1], pairs[links[k]:links[k + 1]])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of ids with their number of links, added up over many documents."""
    held, size = [], 0
    for batch in batches:
        for pairs, times in zip(batch["pairs"], batch["times"]):
            held.append((np.frombuffer(pairs, np.uint32), np.frombuffer(times, np.uint32)))
            size += len(held[-1][0])
            if size > 4_000_000:
                held, size = [_summed(held)], 0
                if len(held[0][0]) > 2_000_000:
                    yield pd.DataFrame({"pair": held[0][0].astype(np.int64), "n": held[0][1].astype(np.int64)})
                    held = []
    if held:
        pairs, times = _summed(held)
        yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": times.astype(np.int64)})


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, index = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    return pairs, np.bincount(index, np.concatenate([t for _, t in held]), len(pairs)).astype(np.int64)


def _price(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over the links whose pairs are frequent, and the other pairs."""
        for batch in batches:
            rows = []
            for row, mine, times in zip(batch["row"], batch["pairs"], batch["times"]):
                mine, times = np.frombuffer(mine, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
                known = pairs[at] == mine if len(pairs) else np.zeros(len(mine), bool)
                at, n = at[known], times[known]
                rows.append((row, int((n * best[at]).sum()), int((n * counts[at]).sum()), mine[~known].astype(np.int64), times[~known]))
            yield pd.DataFrame(rows, columns=["row", "n_best", "count_sum", "others", "times"])
    return run


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                   frequent: int = FREQUENT, part: int = PART) -> DataFrame:
    """How two tokenizers' tokens of each text overlap, and how usual these overlaps are in all texts.

    Both read the text with a space before it. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the stretches between bytes at which tokens of both end,
    ``n_links`` the pairs of overlapping tokens, and ``n_group_links`` the pairs
    within one group. ``groups_sha256`` is the digest of the groups' ids, written
    ``a1,a2|b1;a3|b2,b3``. A pair of ids counts as often as it is linked in all
    texts: ``count_sum`` adds that up over a text's links, and ``n_best`` counts
    the links whose pair is the most frequent one (or one of them) of its second
    id. Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and an empty digest. Repeated rows each count and give a row.
    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(own.mapInPandas(_align(folder, part), _ALIGNED), "aligned", compression="zstd")
    counts = found.select("pairs", "times").mapInPandas(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFF)), "pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = stored(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")), "counts")
    usual = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    priced = stored(found.select("row", "pairs", "times").mapInPandas(
        _price(usual["pair"].to_numpy(np.int64), usual["n"].to_numpy(np.int64), usual["best"].to_numpy(np.int64)),
        "row long, n_best long, count_sum long, others array<long>, times array<long>"), "priced")
    rare = priced.select("row", F.explode(F.arrays_zip("others", "times")).alias("pair")).select(
        "row", F.col("pair.others").alias("pair"), F.col("pair.times").alias("times"))
    rare = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                                                        F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return (found.drop("pairs", "times").join(priced.select("row", "n_best", "count_sum"), "row").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256", "n_group_links"))
