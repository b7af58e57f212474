"""Mixes sources to target weights, in whole blocks of words.

Targets share out the corpus by weight. Every source is cut into shards, and
Sainte-Laguë apportionment gives each shard a whole number of equal blocks.
Documents stand in a seeded order inside their shard; its blocks are taken
from a seeded start onwards, around and around if the shard repeats. All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Small blocks keep small sources near their targets; no step makes a row per block.
BLOCK_WORDS = 8
SHARD_WORDS = 4_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: its size and the words the mix should take from it.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, take the weights in turn. No target exceeds ``repeats`` times the
    source; what is above goes to the others by weight. With sources ordered
    by how soon they are full, all before some point are full and the rest
    share what is left, so one running sum finds that point. The windows
    without a key hold one row per source.
    """
    weight = F.array(*[F.lit(w) for w in weights])[(F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)]
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, here_on = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    most = F.col("source_size") * repeats
    total = F.sum("source_size").over(Window.partitionBy())
    rate = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(here_on)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("full_at", most / F.col("weight")).withColumn("rate", rate)
            .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate")))
                        .over(Window.partitionBy())["rate"])
            .select("source", "source_size",
                    F.least(most.cast("double"), F.coalesce(F.col("weight") * F.col("rate"), F.lit(0.0))).alias("target")))


def apportion(shards: DataFrame, block: int, repeats: int) -> DataFrame:
    """Adds ``blocks``: the highest quotients ``votes / (2 k - 1)`` win the blocks.

    ``shards`` has ``size`` and ``votes`` (words wanted). At the least and the
    greatest price a block can have, rounding gives each shard its sure and its
    possible blocks. They differ by at most two per shard on average, and only
    those are ranked. No shard gets more blocks than ``repeats`` times its size holds.
    """
    whole = Window.partitionBy()
    count, votes = F.count("*").over(whole), F.sum("votes").over(whole)
    blocks = F.round(votes / block)
    most = F.floor(F.col("size") * repeats / block)

    def seats(price: Column) -> Column:
        return F.least(F.floor(F.col("votes") / price + 0.5), most)

    bounds = shards.withColumn("all", blocks).withColumn(
        "sure", F.when(blocks > count / 2, seats(votes / (blocks - count / 2))).otherwise(0).cast("long")).withColumn(
        "possible", F.when(votes > 0, seats(votes / (blocks + count / 2))).otherwise(0).cast("long"))
    bounds = bounds.withColumn("left", F.col("all") - F.sum("sure").over(whole))
    ranked = (bounds.where("possible > sure").select("source", "shard", "votes", "left", F.explode(F.sequence(
        F.col("sure") + 1, "possible")).alias("seat"))
        .withColumn("place", F.row_number().over(Window.orderBy(
            (F.col("votes") / (2 * F.col("seat") - 1)).desc(), F.col("source").asc_nulls_last(), "shard", "seat")))
        .where("place <= left").groupBy("source", "shard").agg(F.count("*").alias("more")))
    joined = bounds.alias("b").join(ranked.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source"))
                                    & (F.col("b.shard") == F.col("r.shard")), "left")
    return joined.select("b.source", "b.shard", "b.size", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("blocks"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             keep_rows: bool = False, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
             block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """Per document: how many of its words the mix takes, repeats counted.

    Returns ``id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (both of its source) and ``taken``, at most ``repeats`` times
    the size; with ``keep_rows`` also ``row``, the document as it came. A null
    source is a source of its own. Documents that tie in the seeded order are
    ordered by id and size, so reruns agree; equal rows are interchangeable.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if keep_rows else []))
    targets = source_targets(rows.select("source", "size"), weights, repeats)
    parts = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    place = F.xxhash64("id", F.lit(seed))
    dealt = (rows.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "source_size", "target", F.pmod(place, parts).alias("shard"),
                     F.xxhash64("id", F.lit(seed + 1)).alias("place")))
    shards = dealt.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("size"))
    shards = shards.where("size > 0").withColumn("votes", F.col("target") * F.col("size") / F.col("source_size"))
    quotas = apportion(shards.select("source", "shard", "size", "votes"), block, repeats)
    quotas = quotas.select(F.col("source").alias("of"), F.col("shard").alias("part"), F.col("size").alias("length"),
                           (F.col("blocks") * block).alias("words"),
                           (F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.ceil(F.col("size") / block)) * block).alias("from"))
    end = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("place", "id", "size")
                             .rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("end", end).join(
        quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
    rest = F.col("words") % F.col("length")

    def overlap(shift: Column) -> Column:
        return F.greatest(F.lit(0), F.least("end", F.col("from") + rest - shift)
                          - F.greatest(F.col("end") - F.col("size"), F.col("from") - shift))

    taken = F.floor(F.col("words") / F.col("length")) * F.col("size") + overlap(F.lit(0)) + overlap(F.col("length"))
    return placed.select("id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
                         *(["row"] if keep_rows else []))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, rounded.

    Columns stay as they are. Documents without words are left out.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mix_plan(docs, keep_rows=True, **options).where("size > 0").withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*"))
