"""Finds benchmark questions in documents, also with other numbers, names or units.

Windows of words are joined by hash, as they are and with typed placeholders
for numbers, names and units. Words found as they are always count. Where a
question was copied with other values, each of its values must have been
replaced by the same one throughout; unrelated text that happens to share a
template fails that test.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import stored
from cdmflow.llm.words import NOT_WORD, chunks, run_hashes, shingles, split_words, word_starts

WINDOW = 8
# The share of a question's windows that a document must hold.
LEAST_SHARE = 0.5
# So many words of a question in a row are a leak, however long the question is.
LEAST_RUN = 13
FILTER_BITS = 1 << 24
_FILTER_PART = 1 << 15
# Units count as such after a number.
UNITS = ("mm cm m km inch inches feet ft yard yards mile miles mg g kg ounce ounces pound pounds lb lbs ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years percent dollar dollars cent cents euro euros degrees mph kmh watt watts volt volts")
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _templates(texts: list[str | None]):
    """The words of each text in lower case, and their templates.

    Each template is the words' hashes with placeholders, which words are
    slots, and which of these the template before doesn't have: numbers and
    units first, then names too. Names are known by their capital, so only the
    last template depends on how a text is written.
    """
    words = split_words([t and t.casefold() for t in texts], NOT_WORD)
    if not len(words.hashes):
        return words, []
    data, start, end = words.data, words.start, words.end

    def holds(wanted: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        seen = np.append(0, np.cumsum(wanted, dtype=np.int32))
        return seen[stop] > seen[begin]

    number = holds((data >= 48) & (data <= 57), start, end)
    first = holds(np.isin(data, np.frombuffer(b".!?:\n", np.uint8)), np.append(0, end[:-1]), start)
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    written, start = word_starts(texts, NOT_WORD)
    initial, second = written[start], written[np.minimum(start + 1, len(written) - 1)]
    name = (initial >= 65) & (initial <= 90) & ((second >= 97) & (second <= 122) | (second >= 128)) & ~first
    unit, after = np.zeros(len(number), bool), np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(words.hashes[after], split_words([UNITS]).hashes)
    measured = np.where(number, NUMBER, np.where(unit, UNIT, words.hashes))
    slots, name = number | unit, name & ~number & ~unit
    return words, [(measured, slots, slots), (np.where(name, NAME, measured), slots | name, name)]


def _windows(width: int, bits: np.ndarray | None = None, lengths: Iterable[int] = ()):
    """Windows of each template, each with its place and the values in its slots.

    With ``bits``, only windows marked there, and also those of each of the
    ``lengths``, once a text. Without, a text of fewer than ``width`` words
    also has a window of its own length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["id"].to_numpy()
            for part in chunks(texts):
                words, templates = _templates(texts[part])
                values, counts = words.hashes.view(np.int64), np.diff(words.first)
                plain, text = shingles(words, width)
                runs = np.bincount(text, minlength=len(counts))
                at = np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
                begin = words.first[text] + at
                stop = np.minimum(begin + width, words.first[text + 1])
                for hashes, slots, new in [(None, None, None), *templates]:
                    windows, held = plain, np.arange(len(plain))
                    if new is not None:
                        # A window without further slots is the same as in the template before.
                        seen = np.append(0, np.cumsum(new, dtype=np.int32))
                        # One made up of values mostly, such as a row of numbers, says nothing about its text.
                        values_before = np.append(0, np.cumsum(slots, dtype=np.int32))
                        held = np.flatnonzero((seen[stop] > seen[begin])
                                              & (2 * (values_before[stop] - values_before[begin]) <= stop - begin))
                        windows = run_hashes(hashes, begin[held], counts[text[held]], width)
                    if bits is not None:
                        found = _marked(bits, windows)
                        windows, held = windows[found], held[found]
                    if len(held):
                        places = zip(begin[held].tolist(), stop[held].tolist())
                        yield pd.DataFrame({
                            "id": ids[part][text[held]], "window": windows.view(np.int64), "at": at[held].astype(np.int32),
                            "slots": [[] if new is None else values[a:b][slots[a:b]] for a, b in places]})
                for length in range(1, width) if bits is None else lengths:
                    windows, text = shingles(words, length)
                    found = np.flatnonzero(counts[text] == length if bits is None else (counts[text] >= length) & _marked(bits, windows))
                    if len(found):
                        yield pd.DataFrame({"id": ids[part][text[found]], "window": windows.view(np.int64)[found], "at": np.int32(0),
                                            }).drop_duplicates().assign(slots=lambda rows: [[]] * len(rows))
    return run


def _short(width: int):
    """The number of words of each text that has fewer than ``width``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.diff(split_words(batch["text"].tolist(), NOT_WORD).first)
            yield pd.DataFrame({"words": np.unique(counts[(counts > 0) & (counts < width)])})
    return run


def _marked(bits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which windows have their bit set in the bitmap."""
    place = windows & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each window's hash."""
    bit = F.col("window").bitwiseAND(FILTER_BITS - 1)
    parts = (windows.select(F.floor(bit / _FILTER_PART).alias("part"), (bit % _FILTER_PART).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // _FILTER_PART, _FILTER_PART // 8), np.uint8)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW,
                    least_share: float = LEAST_SHARE, least_run: int = LEAST_RUN) -> DataFrame:
    """One row per document and benchmark item that it holds.

    A document holds an item if it has ``least_share`` of its windows, or
    ``least_run`` of its words in a row, word for word. An item of fewer than
    ``width`` words must be there as a whole, also within a longer document;
    with other values it counts only if the document is nothing else.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows found)
    and ``reworded`` (true if numbers, names or units differ). Words are
    compared in lower case and without punctuation. Null and empty texts match
    nothing; rows without id are left out, rows that repeat an id count as one
    document.
    """
    schema = "id long, window long, at int, slots array<long>"

    def rows(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")

    texts = rows(benchmark, item_col, item_text_col).dropDuplicates()
    lengths = [r.words for r in texts.mapInPandas(_short(width), "words long").distinct().collect()]
    items = stored(texts.mapInPandas(_windows(width), schema), "benchmark-windows")
    sizes = items.groupBy("id").agg(F.count_distinct("at").alias("windows"))
    found = rows(docs, id_col, text_col).mapInPandas(_windows(width, _filter(items), lengths), schema)
    pair = F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))
    met = found.alias("d").join(items.alias("i"), F.col("d.window") == F.col("i.window")).select(
        F.col("d.id").alias("doc"), F.col("i.id").alias("item"), (F.col("d.at") - F.col("i.at")).alias("shift"),
        F.col("i.at").alias("at"), pair.alias("pairs"))
    # Windows with the same shift belong to one copy of the item.
    copies = met.groupBy("doc", "item", "shift").agg(
        F.collect_set(F.when(F.size("pairs") == 0, F.col("at"))).alias("same"), F.collect_set("at").alias("places"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    replaced = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    copies = copies.withColumn("places", F.when(replaced, F.col("places")).otherwise(F.col("same"))).where(F.size("places") > 0)
    # Places are distinct and in order: if the one ``more`` entries on is ``more`` places on, all between are there.
    same, more = F.sort_array("same"), max(0, least_run - width)
    whole_run = F.exists(F.transform(same, lambda at, i: F.get(same, i + more) == at + more), lambda far: far)
    copies = copies.withColumn("run", F.coalesce(whole_run, F.lit(False)))
    leaks = copies.groupBy("doc", "item").agg(
        F.max("run").alias("run"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.max(F.exists("pairs", lambda p: p["item"] != p["doc"])).alias("reworded"))
    return (leaks.join(sizes.withColumnRenamed("id", "item"), "item").withColumn("share", F.col("found") / F.col("windows"))
            .where((F.col("share") >= least_share) | F.col("run"))
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "share", "reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item; those without id stay."""
    leaked = benchmark_leaks(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
