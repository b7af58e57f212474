"""The concept ancestor table derived from hierarchical links.

Paths are extended one edge per round: round L holds the distinct
(ancestor, descendant) pairs joined by a path of exactly L edges. The rounds
stop when no path of the next length exists, so the number of rounds is the
depth of the hierarchy, not its size. Each round is checkpointed, which
keeps plans short and lets a lost executor redo one round only. Shortest and
longest path lengths are the first and last round a pair appears in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIERARCHY_RELATIONSHIPS = ("Is a", "RxNorm has ing")


class CyclicHierarchy(ValueError):
    """The links contain a cycle, so path lengths are unbounded."""


def hierarchy_edges(concept_relationship: DataFrame,
                    relationships: tuple[str, ...] = HIERARCHY_RELATIONSHIPS) -> DataFrame:
    """(descendant, ancestor) pairs of valid hierarchical links, each once."""
    return (concept_relationship
            .filter(F.col("invalid_reason").isNull() & F.col("relationship_id").isin(*relationships))
            .select(F.col("concept_id_1").alias("descendant_concept_id"),
                    F.col("concept_id_2").alias("ancestor_concept_id"))
            .distinct())


def concept_ancestor_closure(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair with its shortest and longest path length.

    Adds (c, c, 0, 0) for each valid standard concept. Raises
    ``CyclicHierarchy`` as soon as a path leads back to its own concept.
    """
    edges = hierarchy_edges(concept_relationship).checkpoint(eager=True)
    step = edges.select(F.col("descendant_concept_id").alias("__mid"),
                        F.col("ancestor_concept_id").alias("__up"))
    frontier = edges.select("ancestor_concept_id", "descendant_concept_id")
    rounds = []
    length = 1
    while not frontier.isEmpty():
        if not frontier.filter("ancestor_concept_id = descendant_concept_id").isEmpty():
            raise CyclicHierarchy(f"a path of {length} links leads back to its own concept")
        rounds.append(frontier.withColumn("__len", F.lit(length)))
        frontier = (frontier.join(step, F.col("ancestor_concept_id") == F.col("__mid"))
                    .select(F.col("__up").alias("ancestor_concept_id"), "descendant_concept_id")
                    .distinct().checkpoint(eager=True))
        length += 1
    spark = concept.sparkSession
    paths = spark.createDataFrame([], "ancestor_concept_id bigint, descendant_concept_id bigint, __len int")
    for part in rounds:
        paths = paths.unionByName(part)
    closure = paths.groupBy("ancestor_concept_id", "descendant_concept_id").agg(
        F.min("__len").cast("int").alias("min_levels_of_separation"),
        F.max("__len").cast("int").alias("max_levels_of_separation"))
    own = concept.filter((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull()).select(
        F.col("concept_id").alias("ancestor_concept_id"), F.col("concept_id").alias("descendant_concept_id"),
        F.lit(0).alias("min_levels_of_separation"), F.lit(0).alias("max_levels_of_separation"))
    return closure.unionByName(own)
