"""Splits batches of texts into words and hashes them, a whole batch at a time.

Several operators need every word of every text. Splitting in Python costs
about as much as all their other work together, so this module works on the
UTF-8 bytes with numpy. A word's hash is a polynomial of its bytes modulo 2^64,
taken as the difference of two running sums and mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Every ASCII byte that is neither a letter nor a digit.
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
CHUNK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of several texts, in order.

    ``first`` holds, for each text, the position of its first word, and one
    more entry with the number of words; ``start`` and ``end`` are byte
    offsets into ``data``, and ``texts_begin`` is where each text's bytes begin.
    """
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    texts_begin: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 1) -> np.ndarray:
    """``n`` odd 64-bit values that depend only on their position and the seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(seed)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the hash base and of its inverse."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def word_starts(texts: Iterable[str | None], delimiters: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and where words begin in them, as in ``split_words`` but without hashes."""
    data = np.frombuffer("\n".join(t or "" for t in texts).encode() + b"\n", np.uint8)
    inside = (byte_values(delimiters) != 0)[data]
    return data, np.flatnonzero(inside & ~np.append(False, inside[:-1]))


@lru_cache(maxsize=8)
def byte_values(delimiters: bytes) -> np.ndarray:
    """What each byte adds to a hash: A-Z count as a-z, delimiters as 0."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[list(delimiters)] = 0
    return values


def split_words(texts: Iterable[str | None], delimiters: bytes = WHITE_SPACE) -> Words:
    """Words are the runs of bytes between delimiters; a null text has none."""
    encoded = [(t or "").encode() for t in texts]
    sizes = np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    values = byte_values(delimiters)[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(values, 0, out=inside[1:])
    # The last byte is a delimiter, so every word ends before the data does.
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    values *= _powers(max(20, len(data).bit_length()))[0][:len(data)]
    sums = np.cumsum(values, out=values)
    texts = np.append(0, np.cumsum(sizes))
    first = np.searchsorted(start, texts)
    return Words(data, start, end, hash_ranges(sums, start, end), first, sums, texts)


def hash_ranges(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, none of them empty; equal bytes have equal hashes."""
    inverse = _powers(max(20, len(sums).bit_length()))[1]
    return mix((sums[end - 1] - np.where(start > 0, sums[start - 1], np.uint64(0))) * inverse[start])


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of about ``limit`` characters, so that a batch's arrays stay small."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text each belongs to.

    A text with fewer words has one run, its whole sequence of words.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[text]
    return run_hashes(words.hashes, at, counts[text], width), text


def run_hashes(hashes: np.ndarray, at: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words that begin at ``at``, in texts of ``counts`` words."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    factors = constants(width, seed=2)
    total = np.zeros(len(at), np.uint64)
    short = counts < width
    for k in range(width):
        part = padded[at + k] * factors[k]
        if short.any():
            part[short & (k >= counts)] = k
        total += part
    return mix(total)


def distinct_shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in text order, and the text of each."""
    hashes, text = shingles(split_words(texts), width)
    # Equal shingles of one text get equal keys, those of two texts don't.
    keys = hashes + mix(text.astype(np.uint64))
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) != 0)[:len(keys)]
    keep = np.zeros(len(keys), bool)
    keep[order[new]] = True
    return hashes[keep], text[keep]


def set_names(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each text's set (0 if empty), and the set's size."""
    sizes = np.bincount(text, minlength=n)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ constants(1, seed=3)[0]), dtype=np.uint64))
    ends = np.cumsum(sizes)
    names = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)) | np.uint64(1)
    return np.where(sizes > 0, names, np.uint64(0)), sizes
