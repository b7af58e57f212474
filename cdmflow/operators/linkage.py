"""Finds the persons that two hospitals share although their names and birthdates are written differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two names may differ by this many inserted, deleted or replaced characters.
EDITS = 2


def _identity(patients: DataFrame) -> DataFrame:
    """``id``, ``name`` and a birthdate that is the same if day and month are swapped."""
    day, month = F.dayofmonth("birthdate"), F.month("birthdate")
    return patients.select("id", F.lower(F.concat_ws(" ", F.coalesce("first", F.lit("")), F.coalesce("last", F.lit("")))).alias("name"),
                           (F.year("birthdate") * 10000 + F.least(day, month) * 100 + F.greatest(day, month)).alias("born"))


def _part(name, start, end):
    return F.substring(name, (start + 1).cast("int"), (end - start).cast("int"))


def _own_parts(people: DataFrame) -> DataFrame:
    """Each name cut into one part more than it may have edits."""
    n, parts = F.length("name"), EDITS + 1
    cut = people.withColumn("length", n).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(EDITS))))
    return cut.withColumn("text", _part("name", F.floor(F.col("part") * n / parts), F.floor((F.col("part") + 1) * n / parts)))


def _possible_parts(people: DataFrame) -> DataFrame:
    """The parts that names within ``EDITS`` edits of each name may have in common with it.

    Before part ``p`` of the other name there are at most ``p`` edits and after it
    at most ``EDITS - p``, or an earlier or later part is whole instead. This bounds how far it can have moved.
    """
    places = [(longer, part, moved) for longer in range(-EDITS, EDITS + 1) for part in range(EDITS + 1)
              for moved in range(max(-part, longer - EDITS + part), min(part, longer + EDITS - part) + 1)]
    listed = F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("part"), F.lit(c).alias("moved")) for a, b, c in places])
    tried = people.withColumn("place", F.explode(listed)).select(
        "name", "born", (F.length("name") - F.col("place.longer")).alias("length"), "place.part", "place.moved").filter("length >= 0")
    start, end = (F.floor((F.col("part") + k) * F.col("length") / (EDITS + 1)) for k in (0, 1))
    return (tried.filter(start + F.col("moved") >= 0)
            .withColumn("text", _part("name", start + F.col("moved"), end + F.col("moved"))).drop("moved"))


def link_patients(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """For each of our patients the one of theirs who may be the same person, or NULL.

    Birthdates must be equal, or differ only by swapped day and month. Full names
    may differ by two edits, whatever the letter case. The fewest edits win, then the
    smallest id. Patients without a birthdate are never linked.

    Names aren't compared in pairs for every birthdate: of three parts of a name, two
    edits leave one whole, so only names that share a part near the same place meet.
    Patients with the same name and birthdate are compared as one.
    """
    same = ["born", "length", "part", "text"]
    own = _identity(ours)
    a = _own_parts(_identity(theirs).groupBy("name", "born").agg(F.min(F.struct("id")).alias("first")).select("name", "born", "first.id")).select(
        *same, F.col("id").alias("patient_a"), F.col("name").alias("name_a"))
    b = _possible_parts(own.select("name", "born").distinct()).select(*same, "name")
    met = b.join(a, same).withColumn("edits", F.levenshtein("name_a", "name", EDITS)).filter("edits >= 0")
    nearest = met.groupBy("name", "born").agg(F.min(F.struct("edits", "patient_a")).alias("best"))
    best = own.join(nearest, ["name", "born"]).groupBy(F.col("id").alias("patient_b")).agg(F.min("best").alias("best"))
    return (ours.select(F.col("id").alias("patient_b")).join(best, "patient_b", "left")
            .select("patient_b", F.col("best.patient_a").alias("patient_a"), F.col("best.edits").alias("edits")))
