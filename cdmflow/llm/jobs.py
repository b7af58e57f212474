"""Corpus jobs over the tables of one folder.

Each takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.llm import (alignment, clusters, language, mixing, neighbours, packing, prediction, quality, signatures, similar_sets,
                         templates, toxicity, warc)
from cdmflow.llm.tables import table
from cdmflow.session import fresh_path


def _remainder(divisor: int) -> Column:
    """Splits documents into folds that depend on nothing but their id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor)), F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = _remainder(5) == 0
    found = language.with_language(docs.select("doc_id", "text"), language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and toxic words; a quarter of the labels is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = _remainder(4) == 2
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    found = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"),
                        (F.col("toxic_score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of token ids for training."""
    return packing.pack_documents(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies."""
    return similar_sets.similar_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned without labels, and whether it is worth keeping."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.rated_documents(docs).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How well models of six sevenths of the documents predict each document."""
    docs = table(spark, folder, "documents")
    held_out = _remainder(7) == 2
    found = prediction.scored_documents(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all web pages to compressed archives and lists the records read back from them."""
    path = fresh_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources by weight takes."""
    return mixing.mix_plan(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, reworded or not."""
    return templates.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in each document."""
    return alignment.aligned_tokens(table(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors around 40 centroids, after five rounds."""
    return clusters.clustered(table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and which one of it to keep."""
    return signatures.near_copies(table(spark, folder, "documents"))
