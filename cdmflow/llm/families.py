"""Groups sets by similarity without comparing all pairs of a large family.

Sets that may be linked share an index list. The members of a short list are
compared with each other, after their places in the lists have ruled out most
pairs. A long list can hold thousands of copies of one text, so its members are
compared with one of them, the leader. For two members X and Y of a list with
leader L,

    |X and Y|  <=  min(|X and L|, |Y and L|) + (what X and Y share outside L)

so two members that aren't both linked to L can only be linked if their sizes
leave room for that, or if they share an element that L lacks. The first are few
and compared at once. The others form new, much shorter lists, one for each such
element, which are treated the same way until no list is left. The bound holds for
any set of elements in L's place, so each time the new leader's elements are added
to those of the leaders before it: the cover. All links between groups are found,
and each step's rows grow with the lists' entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.llm.tables import components, stored

# Blocks of set sizes: each is so many times as wide as the one before.
STEP, WIDE_STEP = 1.02, 1.05
# Lists up to this length are compared pair by pair.
SHORT = 32


def least_overlap(a, b, percent: int):
    """The overlap from which two sets of these sizes are linked."""
    return F.ceil((F.col(a) + F.col(b)) * percent / (100 + percent))


def _block(size):
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.log(F.lit(STEP))).cast("int")


def _beside_leader(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs ``cover``, ``leader`` and ``set`` with the row of the set and, under ``led_by``, the leader's elements.

    A leader of many sets is met by copies of its row, so that no task has them all.
    """
    many = pairs.groupBy("cover", "leader").agg(F.ceil(F.count("*") / 500).alias("parts"))
    heads = many.join(rows.select("cover", F.col("set").alias("leader"), F.col("size").alias("leader_size"),
                                  F.col("elements").alias("led_by")), ["cover", "leader"])
    heads = heads.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    dealt = pairs.join(many, ["cover", "leader"]).withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts"))).drop("parts")
    return dealt.join(rows, ["cover", "set"]).join(heads, ["cover", "leader", "part"]).drop("part")


def compared(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``leader`` and ``set`` with their overlap and the least one for a link."""
    return _beside_leader(pairs.select(F.lit(0).cast("long").alias("cover"), "leader", "set").distinct(), rows).select(
        "leader", "set", least_overlap("size", "leader_size", percent).alias("need"),
        F.size(F.array_intersect("elements", "led_by")).alias("overlap"))


def index_entries(values: DataFrame, wanted) -> DataFrame:
    """Index lists from sets' elements: each set is listed under its rarest ones.

    ``values`` has ``cover``, ``family``, ``set``, ``list`` (the element) and ``sets``,
    the number of sets that have it, at least two. ``wanted`` tells how
    many elements a set must share with a partner, as an aggregate of its rows. All but the last
    ``wanted - 1`` are then enough for the two to meet.
    """
    ordered = values.groupBy("cover", "family", "set").agg(F.sort_array(F.collect_list(F.struct("sets", "list"))).alias("all"),
                                                  wanted.cast("int").alias("wanted"))
    ordered = ordered.withColumn("first", F.size("all") - F.col("wanted") + 1).where("first > 0")
    return ordered.select("cover", "family", "set", "wanted", F.size("all").alias("n"),
                          F.posexplode(F.slice("all", F.lit(1), F.col("first"))).alias("at", "entry")).select(
        "cover", "family", F.col("entry.list").alias("list"), "set", F.col("entry.sets").alias("sets"),
        (F.col("n") - F.col("at")).alias("rest"), "wanted")


def _met(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs that share short lists, as long as their places there allow a link.

    Lists come in the order of their lengths, so up to the last short list that
    two sets share all shared ones are known, and after it there are at most as
    many as the shorter rest holds.
    """
    short = entries.where(F.col("sets") <= SHORT)
    a = short.select("family", "list", *[F.col(c).alias(f"{c}_a") for c in ("set", "size", "group", "rest", "wanted")])
    b = short.select("family", "list", *[F.col(c).alias(f"{c}_b") for c in ("set", "size", "group", "rest", "wanted")])
    fits = F.least("size_a", "size_b") >= F.ceil(F.greatest("size_a", "size_b") * percent / 100)
    pairs = a.join(b, ["family", "list"]).where((F.col("set_a") < F.col("set_b")) & (F.col("group_a") != F.col("group_b")) & fits)
    return (pairs.groupBy("family", F.col("set_b").alias("leader"), F.col("set_a").alias("set"))
            .agg(F.count("*").alias("n"), F.least(F.min("rest_a"), F.min("rest_b")).alias("rest"),
                 F.greatest(F.max("wanted_a"), F.max("wanted_b")).alias("wanted"))
            .where("n + rest - 1 >= wanted").select("leader", "set").distinct())


def families(sets: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Each linked set with the smallest set name of its group: ``node``, ``root``.

    ``sets`` has ``set`` (long), ``size``, ``weight`` and ``shingles``; of a long
    list's members the one with the most weight leads, best one that is typical
    of its copies. ``lists`` comes from ``index_entries``: any two linked sets
    share a list. Sets are linked from ``percent`` of Jaccard similarity.
    """
    spark = sets.sparkSession
    groups = spark.createDataFrame([], "node long, root long")
    known = sets.select("set", "weight", "size")
    whole = sets.select(F.lit(0).cast("long").alias("cover"), "set", "size", F.lit(0).alias("covered"),
                        F.col("shingles").alias("elements"))
    rows = whole

    def link(found: DataFrame) -> None:
        nonlocal groups
        found = stored(found.where("overlap >= need").select(F.col("leader").alias("a"), F.col("set").alias("b")), "links")
        if not found.isEmpty():
            known_links = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
            groups = components(known_links.unionByName(found))

    while not lists.isEmpty():
        def grouped(rows: DataFrame) -> DataFrame:
            return rows.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
                "group", F.coalesce("root", "set")).drop("root")

        link(compared(_met(grouped(lists.join(known, "set")), percent), whole, percent))
        long = lists.where(F.col("sets") > SHORT)
        heads = (grouped(long.join(known, "set")).groupBy("list")
                 .agg(F.max(F.struct("weight", "set")).alias("head"), F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low <> high").select("list", F.col("head.set").alias("leader")))
        pairs = stored(long.join(heads, "list").where("set <> leader").select("cover", "leader", "set").distinct(), "led")
        if pairs.isEmpty():
            break
        tested = stored(compared(pairs, whole, percent), "tested")
        link(tested)
        met = _beside_leader(pairs, rows).join(tested.select("leader", "set", (F.col("overlap") >= F.col("need")).alias("linked")),
                                               ["leader", "set"])
        members = grouped(met.select(
            F.xxhash64("cover", "leader").alias("cover"), "set", "size", "linked", F.col("covered").alias("before"),
            (F.col("covered") + F.size(F.array_intersect("elements", "led_by"))).alias("covered"),
            F.array_except("elements", "led_by").alias("elements")))
        # Only a leader whose members are in several groups can bring another link.
        split = members.groupBy("cover").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        rows = stored(members.join(split.select("cover"), "cover", "left_semi"), "members")
        link(compared(_undecided(rows, percent), whole, percent))
        lists = stored(_beyond(rows, percent), "lists")
        rows = rows.select("cover", "set", "size", "covered", "elements")
    return groups


def _undecided(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different groups that may be linked by what both share with their cover."""
    # The largest partner whose least overlap with the set is within what it shares with the cover.
    most = F.floor(F.col("covered") * (100 + percent) / percent) - F.col("size")
    columns = ["set", "size", "covered", "before", "group"]
    strays = (members.where("not linked").withColumn("most", most).where(F.col("most") >= F.ceil(F.col("size") * percent / 100))
              .select("cover", *[F.col(c).alias(f"{c}_a") for c in columns], F.explode(F.sequence(
                  _block(F.ceil(F.col("size") * percent / 100)), _block(F.least(F.col("most"), F.ceil(F.col("size") * 100 / percent))))
              ).alias("block")))
    others = members.select("cover", *[F.col(c).alias(f"{c}_b") for c in columns], _block(F.col("size")).alias("block"))
    need = least_overlap("size_a", "size_b", percent)
    return (strays.join(others, ["cover", "block"])
            .where((F.col("group_a") != F.col("group_b")) & (need <= F.least("covered_a", "covered_b"))
                   & (need > F.least("before_a", "before_b")))
            .select(F.greatest("set_a", "set_b").alias("leader"), F.least("set_a", "set_b").alias("set")).distinct())


def _beyond(members: DataFrame, percent: int) -> DataFrame:
    """New lists of the members of one cover that share an element it lacks.

    How many such elements two sets must share depends on their sizes, so each
    pair meets in a list for the block of sizes that its smaller set is in.
    """
    block = F.floor(F.log(F.greatest("size", F.lit(1))) / F.log(F.lit(WIDE_STEP))).cast("int")
    lowest = F.floor(F.log(F.greatest(F.ceil(F.col("size") * percent / 100), F.lit(1))) / F.log(F.lit(WIDE_STEP))).cast("int")
    smallest = F.floor(F.pow(F.lit(WIDE_STEP), F.col("block")))
    least = F.ceil((F.col("size") + smallest) * percent / (100 + percent)) - F.col("covered")
    sized = (members.withColumn("own", block).withColumn("block", F.explode(F.sequence(lowest, block)))
             .withColumn("wanted", F.greatest(least, F.lit(1))).where(F.col("wanted") <= F.size("elements")))
    sized = sized.select("cover", F.xxhash64("cover", "block").alias("family"), "set", "group", "wanted",
                         (F.col("own") == F.col("block")).alias("own"), "elements")

    def shared(rows: DataFrame, elements) -> DataFrame:
        entries = rows.select("cover", "family", "set", "group", "wanted", "own", F.explode(elements).alias("element"))
        entries = entries.withColumn("list", F.xxhash64("family", "element")).drop("element")
        several = entries.groupBy("list").agg(F.count("*").alias("sets"), F.min("group").alias("low"), F.max("group").alias("high"),
                                              F.max("own").alias("own")).where("low <> high and own")
        return entries.join(several.select("list", "sets"), "list")

    # In any fixed order, partners share one of the elements before the last ``wanted - 1``; most sets share none of those.
    first = F.slice(F.sort_array("elements"), F.lit(1), F.size("elements") - F.col("wanted").cast("int") + 1)
    likely = shared(sized, first).select("family", "set").distinct()
    return index_entries(shared(sized.join(likely, ["family", "set"], "left_semi"), F.col("elements")), F.first("wanted"))
