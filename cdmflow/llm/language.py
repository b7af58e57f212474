"""Tells a text's language with a small convolutional network over its bytes.

Bytes become short vectors, filters of several widths slide over them, the
strongest response of each filter in a window is kept, and a softmax turns
these into languages. A text's answer is the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import balanced_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_DIM = 8
SAMPLE_PER_LANGUAGE = 800
# Windows of each text that the network learns from.
WINDOWS_PER_TEXT = 4
EPOCHS = 4
BATCH = 64
UNKNOWN = "und"


class Network(NamedTuple):
    """``languages`` is empty if there was nothing to learn from."""
    languages: list[str]
    bytes: np.ndarray    # 256 x BYTE_DIM
    filters: np.ndarray  # widest * BYTE_DIM x all filters
    bias: np.ndarray
    out: np.ndarray      # all filters x languages
    out_bias: np.ndarray


def windows(texts: list[str], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fixed-length windows over the UTF-8 bytes, their text, and how many bytes each holds.

    Neighbours overlap by what the widest filter needs, so no run of bytes is
    missed; the last window is filled up with zeros.
    """
    data = [t.encode() for t in texts]
    step = length - max(WIDTHS) + 1
    counts = np.array([max(1, -(-(len(d) - length) // step) + 1) for d in data])
    joined = np.frombuffer(b"".join(data) + bytes(length), np.uint8)
    begin = np.cumsum([0] + [len(d) for d in data])
    text = np.repeat(np.arange(len(data)), counts)
    at = begin[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    held = np.minimum(begin[text + 1] - at, length)
    out = joined[at[:, None] + np.arange(length)]
    out[np.arange(length) >= held[:, None]] = 0
    return out, text, held


def _responses(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter at every place of the windows, and the bytes' vectors it saw."""
    widest = max(WIDTHS)
    vectors = net.bytes[rows]
    places = rows.shape[1] - widest + 1
    seen = np.lib.stride_tricks.as_strided(
        vectors, (len(rows), places, widest * BYTE_DIM), vectors.strides[:2] + vectors.strides[2:])
    seen = np.ascontiguousarray(seen).reshape(-1, widest * BYTE_DIM)
    return (seen @ net.filters).reshape(len(rows), places, -1), seen.reshape(len(rows), places, -1)


def _softmax(odds: np.ndarray) -> np.ndarray:
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Narrow filters see only the first bytes of each place."""
    return np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, BYTE_DIM)[:, None] * np.ones(FILTERS) for w in WIDTHS],
                          axis=1).astype(np.float32)


def fit(texts: list[str], labels: list[str], seed: int = 0, per_text: int = WINDOWS_PER_TEXT) -> Network:
    """Trains the network on up to ``per_text`` windows of each text, drawn from all over it."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    rows, text, held = windows(texts)
    order = rng.permutation(len(rows))
    seen = pd.Series(text[order]).groupby(text[order]).cumcount().to_numpy()
    use = order[(seen < per_text) & (held[order] > 0)]
    rows, goal = rows[use], np.array([languages.index(label) for label in labels])[text[use]]
    mask = _filter_mask()
    shapes = {"bytes": (256, BYTE_DIM), "filters": mask.shape, "bias": mask.shape[1:],
              "out": (mask.shape[1], len(languages)), "out_bias": (len(languages),)}
    scales = {"bytes": 0.5, "filters": 0.25, "bias": 0, "out": 0.1, "out_bias": 0}
    values = {k: (rng.standard_normal(s) * scales[k]).astype(np.float32) for k, s in shapes.items()}
    values["filters"] *= mask
    mean, spread = ({k: np.zeros_like(v) for k, v in values.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for begin in range(0, len(rows), BATCH):
            some = order[begin:begin + BATCH]
            net = Network(languages, **values)
            response, vectors = _responses(net, rows[some])
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            wrong = _softmax(active @ net.out + net.out_bias)
            wrong[np.arange(len(some)), goal[some]] -= 1
            wrong /= len(some)
            back = (wrong @ net.out.T) * (pooled > 0)
            chosen = vectors[np.arange(len(some))[:, None], best]
            to_vectors = (back[:, :, None] * net.filters.T).reshape(-1, max(WIDTHS), BYTE_DIM)
            which = rows[some][np.arange(len(some))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            slope = np.zeros_like(values["bytes"])
            np.add.at(slope, which.reshape(-1), to_vectors.reshape(-1, BYTE_DIM))
            slopes = {"bytes": slope, "filters": np.einsum("nf,nfd->df", back, chosen) * mask, "bias": back.sum(axis=0),
                      "out": active.T @ wrong, "out_bias": wrong.sum(axis=0)}
            step += 1
            for k, g in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                rate = 0.005 * (1 - epoch / EPOCHS)
                values[k] = (values[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
            values["bytes"][0] = 0
    return Network(languages, **values)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> Network:
    """Learns from at most ``per_language`` texts of each label."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(label_col).alias("label")).where(F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(rows, per_language)
    if not sample:
        return Network([], *[np.zeros(0)] * 5)
    return fit([r.text for r in sample], [r.label for r in sample])


def classify(net: Network, texts: list[str]) -> np.ndarray:
    """The probability of each language for each text."""
    rows, text, held = windows(texts)
    total = np.zeros((len(texts), len(net.languages)))
    for begin in range(0, len(rows), BATCH):
        some = slice(begin, begin + BATCH)
        pooled = _responses(net, rows[some])[0].max(axis=1) + net.bias
        np.add.at(total, text[some], _softmax(np.maximum(pooled, 0) @ net.out + net.out_bias) * np.maximum(held[some], 1)[:, None])
    return total / total.sum(axis=1, keepdims=True)


def with_language(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """All documents with ``lang_pred`` and ``lang_score``, the probability of that language.

    The whole text counts. Texts that are null or have no letter get ``und``
    and 0, and so does every text if the network has no language. Columns of
    these two names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            out = []
            for begin in range(0, len(texts), 256):
                odds = classify(net, texts[begin:begin + 256])
                best = odds.argmax(axis=1)
                out.append(pd.DataFrame({"lang": [net.languages[i] for i in best], "score": odds.max(axis=1)}))
            yield pd.concat(out) if out else pd.DataFrame({"lang": pd.Series(dtype=str), "score": pd.Series(dtype=float)})

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not net.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    found = docs.withColumn("_language", predict(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns({"lang_pred": F.when(readable, F.col("_language.lang")).otherwise(UNKNOWN),
                              "lang_score": F.when(readable, F.col("_language.score")).otherwise(0.0)}).drop("_language")
