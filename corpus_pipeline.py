"""Turns raw documents into packed training rows, stage by stage.

Low-quality documents go first, then near copies and documents that hold
benchmark items. What is left is mixed to the sources' weights and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmflow.llm import mixing, packing, quality, similar_sets, templates
from cdmflow.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return similar_sets.distinct_documents(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return templates.without_leaks(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each starts from the stored result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
