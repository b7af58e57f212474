"""Finds near copies by MinHash signatures, and confirms them on the full sets.

A signature has one coordinate for each of several hash functions: the smallest
value that the function gives to a word run of the text. Two texts agree in a
coordinate with the probability of their Jaccard similarity. Texts are posted
under their coordinates' values, and texts with enough agreeing coordinates are
compared:

1. Texts that agree with no other one in enough coordinates drop out, first by a
   quarter of the coordinates and then by all of them.
2. Of what is left, each text is looked up only under its rarest values. If two
   texts agree in ``matches`` of ``n`` coordinates, one of any ``n - matches + 1``
   is among those, so the longest lists are skipped.
3. Texts that meet are compared by their whole sets; see ``families`` for how
   large groups of copies are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.families import families, index_entries
from cdmflow.llm.tables import stored
from cdmflow.llm.words import chunks, constants, distinct_shingles, set_names

WIDTH = 4
PERCENT = 80
COORDINATES = 64
# Texts that are 80 % alike agree in fewer of the 64 coordinates once in 200,000 times.
MATCHES = 36
# The coordinates looked at first, and how many must agree (missed once in 4 million times).
FIRST, FIRST_MATCHES = 16, 4

_SIGNED = "id long, text_key long, set long, size int, signature array<long>"


def signatures(hashes: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of coordinates for each set that isn't empty; ``hashes`` holds the sets one after another."""
    begin = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.empty((len(begin), coordinates), np.uint64)
    if len(begin):
        for k, factor in enumerate(constants(coordinates, seed=9)):
            out[:, k] = np.minimum.reduceat(hashes * factor, begin)
    return out


def _sign(width: int, coordinates: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                hashes, text = distinct_shingles(texts[part], width)
                names, sizes = set_names(hashes, text, part.stop - part.start)
                rows = iter(signatures(hashes, sizes, coordinates).view(np.int64))
                yield pd.DataFrame({"id": batch["id"].iloc[part].astype("Int64"), "text_key": batch["text_key"].iloc[part],
                                    "set": names.view(np.int64), "size": sizes.astype(np.int32),
                                    "signature": [next(rows) if n else None for n in sizes]})
    return run


def _shingles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                hashes, text = distinct_shingles(texts[part], width)
                sizes = np.bincount(text, minlength=part.stop - part.start)
                yield pd.DataFrame({"set": batch["set"].iloc[part], "shingles": np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1])})
    return run


def _agreeing(sets: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """Postings of the sets that agree with others in enough coordinates: ``set``, ``value`` and the value's ``sets``."""
    postings = sets.select("set", F.explode(F.slice("signature", 1, coordinates)).alias("value"))
    several = postings.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = postings.join(several, "value")
    return shared.join(shared.groupBy("set").count().where(F.col("count") >= matches), "set")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT,
                coordinates: int = COORDINATES, matches: int = MATCHES) -> DataFrame:
    """One row per document: its id, its set's size, its group, and whether it is the one to keep.

    A text's set holds its distinct runs of ``width`` words (A-Z in lower case,
    split at white space); a shorter text has one run. Documents are linked when
    ``100 * intersection >= percent * union``; every link that is returned has
    been confirmed on the full sets, and a link is missed only if the signatures
    agree in fewer than ``matches`` coordinates. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document with that id. Null and empty
    texts have an empty set, link with nothing and are kept. Repeated rows each
    give a row. A row without id belongs to its group too, and is kept only if
    nothing in the group has an id. Other columns are ignored.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    signed = stored(own.mapInPandas(_sign(width, coordinates), _SIGNED), "signed")
    names = signed.where("size > 0").groupBy("set").agg(F.min("id").alias("id"), F.min("text_key").alias("text_key"),
                                                        F.first("size").alias("size"), F.first("signature").alias("signature"))
    names = stored(names, "sets")
    first = _agreeing(names, min(FIRST, coordinates), FIRST_MATCHES).select("set").distinct()
    postings = stored(_agreeing(names.join(first, "set", "left_semi"), coordinates, matches), "postings")
    rarest = postings.groupBy("set").agg(F.sum("sets").alias("weight"))
    none = F.lit(0).cast("long")
    lists = index_entries(postings.select(none.alias("cover"), none.alias("family"), "set", F.col("value").alias("list"), "sets"),
                          F.lit(matches))
    wanted = names.join(rarest.select("set", "weight"), "set").select("set", "size", "weight", "text_key")
    texts = own.join(wanted.select("text_key", "set"), "text_key").dropDuplicates(["set"]).select("set", "text")
    sets = stored(texts.mapInPandas(_shingles(width), "set long, shingles array<long>").join(wanted.drop("text_key"), "set"), "shingles")
    groups = families(sets, stored(lists, "lists"), percent)
    named = names.select("set", "id").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = signed.select("id", "set", "size").join(named.select("set", "root"), "set", "left").join(least, "root", "left")
    found = found.select("id", "size", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return found.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
