"""Turns documents into fixed-length rows of token ids for training.

Documents are packed by best fit, longest first. A segment tree over the free
room of open rows finds the fullest row that still takes a piece. Longer
documents are cut into pieces, and nothing is dropped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.words import chunks

LENGTH = 2048
# Pieces that are packed together; more pack tighter and need more memory.
WINDOW_TOKENS = 4_000_000
# Characters of the texts that are encoded together; more hold more repeated words and need more memory.
ENCODED_CHARACTERS = 30_000_000
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROW = "input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"


def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class FreeRoom:
    """Open rows by free room, with a search for the least room that is enough.

    A segment tree over the possible amounts of room: a node counts the rows
    below it, so the search goes up to the first subtree on the right that has any.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The room and number of the fullest row with room for ``size``, now removed."""
        node = self.leaves + size
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Packs pieces of these sizes (each at most ``length``) into rows; returns their numbers."""
    rows: list[list[int]] = []
    free = FreeRoom(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = free.take(sizes[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            free.add(room - sizes[piece], row)
    return rows


def _packed(pieces: list[tuple], length: int, pad: int) -> pd.DataFrame:
    out = []
    for row in best_fit([len(p[2]) for p in pieces], length):
        ids, places = np.full(length, pad, np.int32), np.zeros(length, np.int32)
        ends = [0]
        for i in row:
            tokens = pieces[i][2]
            end = ends[-1] + len(tokens)
            ids[ends[-1]:end], places[ends[-1]:end] = tokens, np.arange(len(tokens))
            ends.append(end)
        out.append((ids, places, ends, [pieces[i][0] for i in row], [pieces[i][1] for i in row]))
    return pd.DataFrame(out, columns=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def _pack(ranks: dict[bytes, int], length: int, window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, sizes = tokenizer(ranks).encode_to_numpy, len(ranks), token_sizes(ranks)
        pieces, held = [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            encoded = (tokens for part in chunks(texts, ENCODED_CHARACTERS) for tokens in encode_texts(encode, sizes, texts[part]))
            for doc, tokens in zip(batch["id"].astype(object).where(batch["id"].notna(), None), encoded):
                tokens = np.append(tokens, np.int32(end))
                pieces += [(doc, at, tokens[at:at + length]) for at in range(0, len(tokens), length)]
                held += len(tokens)
                if held >= window:
                    yield from _in_parts(pieces, length, end)
                    pieces, held = [], 0
        if pieces:
            yield from _in_parts(pieces, length, end)
    return run


def _in_parts(pieces: list[tuple], length: int, pad: int) -> Iterator[pd.DataFrame]:
    packed = _packed(pieces, length, pad)
    for begin in range(0, len(packed), 512):
        yield packed.iloc[begin:begin + 512]


def token_sizes(ranks: dict[bytes, int]) -> np.ndarray:
    """The number of bytes of each token."""
    sizes = np.zeros(len(ranks), np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return sizes


def encode_texts(encode, sizes: np.ndarray, texts: list[str | None]) -> list[np.ndarray]:
    """Token ids of each text, where a word that comes again is encoded only once.

    A token may begin with a space but never reaches over one between two words. So
    the different words are encoded in one go, and the bytes of the tokens tell which
    belong to which word. A text's first word has no space before it; these follow
    line ends instead, which are tokens of their own. Texts in which a space is next
    to other white space are encoded as they are.
    """
    parts = pc.split_pattern(pa.array([t or "" for t in texts], pa.string()), " ")
    begin, words = parts.offsets.to_numpy(), parts.flatten().dictionary_encode()
    names, word = words.dictionary, words.indices.to_numpy()
    length, n = pc.binary_length(names).to_numpy(), len(names)
    odd = (length == 0) | pc.not_equal(pc.utf8_trim_whitespace(names), names).to_numpy(zero_copy_only=False)
    # First words are numbered apart from the same words after a space.
    key = word.copy()
    key[begin[:-1]] += n
    used = np.zeros(2 * n, bool)
    used[key] = True
    used = np.flatnonzero(used & ~np.tile(odd, 2))
    spelled, after_space = names.to_numpy(zero_copy_only=False), used < n
    joined = " ".join(["", *spelled[used[after_space]]]) + "\n".join(["", *spelled[used[~after_space] - n]])
    tokens = _encoded(encode, joined)
    ends = np.searchsorted(np.cumsum(sizes[tokens]), np.cumsum(length[used % n] + 1)) + 1
    first, count = np.zeros(2 * n, np.int32), np.zeros(2 * n, np.int32)
    first[used] = np.append(0, ends)[:-1] + ~after_space
    count[used] = ends - first[used]
    counts = count[key]
    stop = np.cumsum(counts, dtype=np.int32)
    place = np.repeat(first[key] - stop + counts, counts)
    place += np.arange(len(place), dtype=np.int32)
    found = np.split(tokens[place], stop[begin[1:-1] - 1])
    for i in np.flatnonzero(np.logical_or.reduceat(odd[word], begin[:-1])):
        found[i] = _encoded(encode, texts[i] or "")
    return found


def _encoded(encode, text: str) -> np.ndarray:
    """Token ids of a text; very long texts are encoded in parts that end before white space."""
    begin, parts = 0, []
    while len(text) - begin > 1_000_000:
        end = text.find(" ", begin + 1_000_000)
        if end < 0:
            break
        parts.append(encode(text[begin:end], disallowed_special=()))
        begin = end
    parts.append(encode(text[begin:] if begin else text, disallowed_special=()))
    return np.concatenate(parts).astype(np.int32)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                   length: int = LENGTH, window: int = WINDOW_TOKENS) -> DataFrame:
    """Rows of ``length`` token ids; a file's ``input_ids`` form one matrix.

    ``position_ids`` restart at every document piece, and ``cu_seqlens`` holds
    where pieces begin and the last ends; ``doc_ids`` and ``doc_offsets`` tell
    which document, and which of its tokens, a piece begins with. Every
    document ends with the first free id, which also fills up rows, so null and
    empty texts are one token long. Ties in length keep the order of the input.
    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(_pack(ranks, length, window), _ROW)
