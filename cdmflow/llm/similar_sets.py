"""Finds documents whose sets of word runs overlap, and groups them.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. The join is exact and never compares all
documents that share a shingle:

1. A set linked to another shares most of its shingles with it. One pass over
   half of the hash space counts, for each distinct set, the shingles that any
   other set has; most documents drop out here.
2. The rest are indexed by the rarest shingles of each set, just enough that
   linked sets meet in one index list. Lists are read in blocks of similar set
   size, and entries whose positions rule out enough overlap are skipped.
3. The position of an entry in its set tells how much the two can still share, so
   most entries of a list are skipped. Sets that are highly similar to a list's
   leader take over its answers; see ``families``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.families import families, index_entries
from cdmflow.llm.tables import stored
from cdmflow.llm.words import chunks, distinct_shingles, set_names

WIDTH = 5
PERCENT = 75
# Text per key range of the first pass; a task holds one range at a time.
RANGE_BYTES = 10_000_000

_COUNTS = "id long, text_key long, set long, size int, sampled int, shared int, part int, sets binary, counts binary"
_KINDS = {"id": "Int64", "text_key": "Int64", "set": "Int64", "size": "Int32", "sampled": "Int32", "shared": "Int32", "part": "Int32",
          "sets": object, "counts": object}
_DEALT = ("range int, keys binary, owners binary, sets binary, ids binary, text_keys binary, sizes binary, sampled binary, "
          "shared binary")


def _deal(width: int, ranges: int):
    """Half of all shingles, packed by key range, with the sets that have them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            ids, text_keys = batch["id"].astype("Int64"), batch["text_key"].to_numpy(np.int64)
            for part in chunks(texts):
                hashes, text = distinct_shingles(texts[part], width)
                sets, sizes = set_names(hashes, text, part.stop - part.start)
                half = hashes & np.uint64(1) == 0
                hashes, text = hashes[half], text[half]
                sampled = np.bincount(text, minlength=len(sets))
                # Copies of a set in this chunk count once.
                _, own, = np.unique(sets, return_index=True)
                once = np.zeros(len(sets), bool)
                once[own] = True
                hashes, text = hashes[once[text]], text[once[text]]
                order = np.argsort(hashes)
                hashes, text = hashes[order], text[order]
                same = hashes[1:] == hashes[:-1]
                met = np.append(False, same) | np.append(same, False)
                shared = np.bincount(text[met], minlength=len(sets))
                # A shingle that several sets here have is sent once, without owner.
                sent = ~met | ~np.append(False, same)
                hashes, owner = hashes[sent], np.where(met, 0, text + 1)[sent]
                where = (hashes >> np.uint64(1)) % np.uint64(ranges)
                order = np.argsort(where, kind="stable")
                edges = np.searchsorted(where[order], np.arange(ranges + 1))
                rows = []
                for r in np.flatnonzero(np.diff(edges)):
                    at = order[edges[r]:edges[r + 1]]
                    have, index = np.unique(owner[at], return_inverse=True)
                    names = np.where(have > 0, sets[np.maximum(have, 1) - 1], np.uint64(0))
                    rows.append((int(r), (hashes[at] >> np.uint64(32)).astype(np.uint32).tobytes(),
                                 index.astype(np.uint32 if len(have) > 65_535 else np.uint16).tobytes(),
                                 names.tobytes(), None, None, None, None, None))
                known = ids[part].notna().to_numpy()
                summary = np.where(known, ids[part].fillna(0), 0).astype(np.int64)
                rows.append((int(sets[0] % np.uint64(ranges)), None, known.tobytes(), sets.tobytes(), summary.tobytes(),
                             text_keys[part].tobytes(), sizes.astype(np.int32).tobytes(), sampled.astype(np.int32).tobytes(),
                             shared.astype(np.int32).tobytes()))
                yield pd.DataFrame(rows, columns=["range", "keys", "owners", "sets", "ids", "text_keys", "sizes", "sampled",
                                                  "shared"])
    return run


def _count_shared(parts: int):
    """For one key range: how many of each set's shingles another set has too.

    A set can have shingles in every range, so these counts are packed, in
    ``parts`` by the set's name; see ``_total``.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found, keys, owners = [], [], []
        for r in rows.itertuples(index=False):
            sets = np.frombuffer(r.sets, np.uint64)
            if r.keys is None:
                known = np.frombuffer(r.owners, bool)
                ids = pd.array(np.frombuffer(r.ids, np.int64), "Int64")
                ids[~known] = pd.NA
                found.append(pd.DataFrame({"id": ids, "text_key": np.frombuffer(r.text_keys, np.int64),
                                           "set": sets.view(np.int64), "size": np.frombuffer(r.sizes, np.int32),
                                           "sampled": np.frombuffer(r.sampled, np.int32),
                                           "shared": np.frombuffer(r.shared, np.int32)}))
            else:
                keys.append(np.frombuffer(r.keys, np.uint32))
                owners.append(sets[np.frombuffer(r.owners, np.uint32 if len(sets) > 65_535 else np.uint16)])
        if keys:
            key, owner = np.concatenate(keys), np.concatenate(owners)
            del keys, owners
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(begin, len(key)))
            del key, order
            # Different owners in a run, or one entry that stood for several sets.
            least = np.minimum.reduceat(owner, begin)
            met = np.repeat((np.maximum.reduceat(owner, begin) != least) | (least == 0), size) & (owner != 0)
            sets, shared = np.unique(owner[met], return_counts=True)
            part = sets % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            held, begin = np.unique(part[order], return_index=True)
            found.append(pd.DataFrame({"part": held.astype(np.int32), **{
                name: [x.tobytes() for x in np.split(values[order], begin[1:])][:len(held)]
                for name, values in (("sets", sets), ("counts", shared.astype(np.int32)))}}))
        return pd.concat([f.reindex(columns=list(_KINDS)).astype(_KINDS) for f in found], ignore_index=True)
    return run


def _total(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds up the packed counts of one part's sets."""
    sets = np.concatenate([np.frombuffer(x, np.int64) for x in rows["sets"]])
    counts = np.concatenate([np.frombuffer(x, np.int32) for x in rows["counts"]])
    names, at = np.unique(sets, return_inverse=True)
    return pd.DataFrame({"set": names, "shared": np.bincount(at, counts).astype(np.int32)})


def _sets(width: int):
    """The shingles of each text whose set has the wanted name."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, wanted = batch["text"].tolist(), batch["set"].to_numpy(np.int64)
            for part in chunks(texts):
                hashes, text = distinct_shingles(texts[part], width)
                names, sizes = set_names(hashes, text, part.stop - part.start)
                lists = np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1])
                good = np.flatnonzero(names.view(np.int64) == wanted[part])
                if not len(good):
                    continue
                yield pd.DataFrame({"set": names.view(np.int64)[good], "size": sizes[good].astype(np.int32),
                                    "shingles": [lists[i] for i in good]})
    return run


def _at_least(size, percent: int):
    """The least overlap of a set of this size with any set linked to it."""
    return F.ceil(size * percent / 100)


def _postings(sets: DataFrame) -> DataFrame:
    """The shingles that several sets have: ``set``, ``size``, ``list`` (the shingle) and ``sets``, their number."""
    entries = sets.select("set", "size", F.explode("shingles").alias("list"))
    several = entries.groupBy("list").agg(F.count("*").alias("sets")).where("sets > 1")
    none = F.lit(0).cast("long")
    return entries.join(several, "list").select(none.alias("cover"), none.alias("family"), "set", "size", "list", "sets")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, the size of its set and its group.

    A text's set holds its distinct runs of ``width`` words (A-Z in lower
    case, split at white space); a shorter text has one run. Documents link
    when ``100 * intersection >= percent * union``. ``component_id`` is the
    smallest id that links lead to, also through rows without id. Null and empty
    texts have an empty set and link with nothing, so they keep their own id.
    Repeated rows and repeated ids each give a row. A row without id gets the
    smallest id of its group, or null if there is none.
    Other columns are ignored. Sets are told apart by 64-bit hashes.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    volume = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + volume // RANGE_BYTES
    counts = stored(own.mapInPandas(_deal(width, ranges), _DEALT).groupBy("range")
                    .applyInPandas(_count_shared(1 + ranges // 8), _COUNTS), "shared")
    documents = counts.where("part is null").select("id", "text_key", "set", "size", "sampled", "shared")
    totals = counts.where("part is not null").groupBy("part").applyInPandas(_total, "set long, shared int")
    names = (documents.unionByName(totals, allowMissingColumns=True).where("set <> 0").groupBy("set")
             .agg(F.min("id").alias("id"), F.min("text_key").alias("text_key"),
                  F.max("size").alias("size"), F.max("sampled").alias("sampled"), F.sum("shared").alias("shared")))
    names = stored(names, "sets")
    likely = names.where(F.col("sampled") - F.col("shared") <= F.col("size") - _at_least(F.col("size"), percent))
    sets = stored(own.join(likely.select("text_key", "set"), "text_key").dropDuplicates(["set"]).select("set", "text")
                  .mapInPandas(_sets(width), "set long, size int, shingles array<long>"), "shingles")
    postings = stored(_postings(sets), "postings")
    lists = stored(index_entries(postings, _at_least(F.first("size"), percent)), "lists")
    weights = postings.groupBy("set").agg(F.sum("sets").alias("weight"))
    groups = families(sets.join(weights, "set"), lists, percent)
    named = names.select("set", F.col("id").alias("least")).join(groups.withColumnRenamed("node", "set"), "set", "left")
    least = named.where("root is not null").groupBy("root").agg(F.min("least").alias("of_group"))
    named = named.join(least, "root", "left").select("set", F.coalesce("of_group", "least").alias("component_id"))
    return documents.join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Repeated rows are reduced to one. Rows of different texts that share an id
    stay or go together; rows without id stay.
    """
    first = (similar_documents(docs, id_col, text_col, **options).where(F.col(id_col) == F.col("component_id"))
             .select(id_col).distinct())
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
