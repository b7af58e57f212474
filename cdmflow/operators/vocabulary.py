"""Code maps from the vocabulary, and lookups of event codes against them.

Both maps share one 16-column shape: the ``source_*`` side describes the
code as it appears in records, the ``target_*`` side the concept it maps to.
Events look up their codes in narrow lists of the codes that a rule allows.
Such a list is measured first and sent to all tasks if it is small enough, so
that a table of events isn't shuffled by code, where a few codes hold most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_COLUMNS = [
    "source_code", "source_concept_id", "source_code_description", "source_vocabulary_id",
    "source_domain_id", "source_concept_class_id", "source_valid_start_date",
    "source_valid_end_date", "source_invalid_reason", "target_concept_id",
    "target_concept_name", "target_vocabulary_id", "target_domain_id",
    "target_concept_class_id", "target_invalid_reason", "target_standard_concept",
]

# Lookups up to this many bytes are sent to all tasks; larger ones are joined by key.
BROADCAST_BYTES = 64 << 20

_SOURCE_FROM_CONCEPT = {
    "source_code": "concept_code", "source_concept_id": "concept_id",
    "source_code_description": "concept_name", "source_vocabulary_id": "vocabulary_id",
    "source_domain_id": "domain_id", "source_concept_class_id": "concept_class_id",
    "source_valid_start_date": "valid_start_date", "source_valid_end_date": "valid_end_date",
    "source_invalid_reason": "invalid_reason",
}
_TARGET_FROM_CONCEPT = {
    "target_concept_id": "concept_id", "target_concept_name": "concept_name",
    "target_vocabulary_id": "vocabulary_id", "target_domain_id": "domain_id",
    "target_concept_class_id": "concept_class_id", "target_invalid_reason": "invalid_reason",
    "target_standard_concept": "standard_concept",
}


def _side(concept: DataFrame, alias: str, mapping: dict[str, str]) -> list:
    return [F.col(f"{alias}.{src}").alias(out) for out, src in mapping.items()]


def custom_code_map(source_to_concept_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Valid local mappings with attributes looked up in ``concept``.

    Source domain and validity dates come from the source concept; the source
    class and all target attributes from the target concept. A missing
    concept gives NULLs; rows are never dropped or deduplicated.
    """
    custom = source_to_concept_map.filter(F.col("invalid_reason").isNull()).alias("m")
    src = concept.select("concept_id", "domain_id", "valid_start_date", "valid_end_date").alias("s")
    tgt = concept.select("concept_id", "concept_name", "domain_id", "concept_class_id",
                         "invalid_reason", "standard_concept").alias("t")
    joined = (custom
              .join(src, F.col("m.source_concept_id") == F.col("s.concept_id"), "left")
              .join(tgt, F.col("m.target_concept_id") == F.col("t.concept_id"), "left"))
    return joined.select(
        F.col("m.source_code").alias("source_code"),
        F.col("m.source_concept_id").cast("bigint").alias("source_concept_id"),
        F.col("m.source_code_description").alias("source_code_description"),
        F.col("m.source_vocabulary_id").alias("source_vocabulary_id"),
        F.col("s.domain_id").alias("source_domain_id"),
        F.col("t.concept_class_id").alias("source_concept_class_id"),
        F.col("s.valid_start_date").alias("source_valid_start_date"),
        F.col("s.valid_end_date").alias("source_valid_end_date"),
        F.col("m.invalid_reason").alias("source_invalid_reason"),
        F.col("m.target_concept_id").cast("bigint").alias("target_concept_id"),
        F.col("t.concept_name").alias("target_concept_name"),
        F.col("m.target_vocabulary_id").alias("target_vocabulary_id"),
        F.col("t.domain_id").alias("target_domain_id"),
        F.col("t.concept_class_id").alias("target_concept_class_id"),
        F.col("t.invalid_reason").alias("target_invalid_reason"),
        F.col("t.standard_concept").alias("target_standard_concept"),
    )


def source_to_standard_map(concept: DataFrame, concept_relationship: DataFrame,
                           source_to_concept_map: DataFrame) -> DataFrame:
    """Codes to standard concepts by one valid 'Maps to' hop, plus custom mappings.

    The relationship name is matched ignoring letter case; the edge and the
    target must be valid, the source concept need not be. The result is a set.
    """
    edges = (concept_relationship
             .filter(F.col("invalid_reason").isNull()
                     & (F.lower(F.col("relationship_id")) == F.lit("maps to")))
             .select("concept_id_1", "concept_id_2").alias("r"))
    c = concept.alias("c")
    t = concept.filter(F.col("invalid_reason").isNull()).alias("t")
    vocab_part = (c.join(edges, F.col("r.concept_id_1") == F.col("c.concept_id"))
                  .join(t, F.col("r.concept_id_2") == F.col("t.concept_id"))
                  .select(*_side(c, "c", _SOURCE_FROM_CONCEPT), *_side(t, "t", _TARGET_FROM_CONCEPT)))
    custom = custom_code_map(source_to_concept_map, concept)
    return vocab_part.select(*MAP_COLUMNS).unionByName(custom.select(*MAP_COLUMNS)).distinct()


def source_to_source_map(concept: DataFrame, source_to_concept_map: DataFrame) -> DataFrame:
    """Every concept, valid or not, mapped to itself, plus custom mappings; a set."""
    c = concept.alias("c")
    self_part = c.select(*_side(c, "c", _SOURCE_FROM_CONCEPT), *_side(c, "c", _TARGET_FROM_CONCEPT))
    custom = custom_code_map(source_to_concept_map, concept)
    return self_part.select(*MAP_COLUMNS).unionByName(custom.select(*MAP_COLUMNS)).distinct()


def sent_if_small(lookup: DataFrame, text: str = "source_code") -> DataFrame:
    """The lookup, marked for broadcasting if its measured size allows; ``text`` is its long column."""
    size = lookup.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 40)).first()[0] or 0
    return F.broadcast(lookup) if size <= BROADCAST_BYTES else lookup


def standard_targets(standard_map: DataFrame, domain: str | None = None,
                     target_vocabulary: str | None = None,
                     source_vocabulary: str | None = None,
                     source_domain: str | None = None) -> DataFrame:
    """Rows of the standard map with a valid standard target, narrowed by rule.

    Returns (source_code, target_concept_id) pairs ready to join on a code.
    """
    cond = (F.col("target_standard_concept") == F.lit("S")) & F.col("target_invalid_reason").isNull()
    if domain is not None:
        cond &= F.col("target_domain_id") == F.lit(domain)
    if target_vocabulary is not None:
        cond &= F.col("target_vocabulary_id") == F.lit(target_vocabulary)
    if source_vocabulary is not None:
        cond &= F.col("source_vocabulary_id") == F.lit(source_vocabulary)
    if source_domain is not None:
        cond &= F.col("source_domain_id") == F.lit(source_domain)
    return sent_if_small(standard_map.filter(cond).select("source_code", "target_concept_id"))


def source_concepts(source_map: DataFrame, vocabulary: str | None = None,
                    domain: str | None = None) -> DataFrame:
    """(source_code, source_concept_id) rows of the source map, narrowed by rule."""
    cond = F.lit(True)
    if vocabulary is not None:
        cond &= F.col("source_vocabulary_id") == F.lit(vocabulary)
    if domain is not None:
        cond &= F.col("source_domain_id") == F.lit(domain)
    return sent_if_small(source_map.filter(cond).select("source_code", "source_concept_id"))


def map_codes(events: DataFrame, code_col: str, targets: DataFrame, sources: DataFrame | None,
              target_col: str = "target_concept_id", source_col: str = "source_concept_id",
              sources_optional: bool = False) -> DataFrame:
    """Attach mapped concepts to events by code.

    Each matching target row and each matching source row give one output
    row, so several matches multiply rows and unmatched codes drop. With
    ``sources_optional`` the source lookup is a left join defaulting to 0.
    """
    t = targets.withColumnRenamed("source_code", "__code_t").withColumnRenamed(
        "target_concept_id", target_col)
    out = events.join(t, F.col(code_col) == F.col("__code_t")).drop("__code_t")
    if sources is None:
        return out
    s = sources.withColumnRenamed("source_code", "__code_s").withColumnRenamed(
        "source_concept_id", source_col)
    how = "left" if sources_optional else "inner"
    out = out.join(s, F.col(code_col) == F.col("__code_s"), how).drop("__code_s")
    if sources_optional:
        out = out.withColumn(source_col, F.coalesce(F.col(source_col), F.lit(0).cast("bigint")))
    return out


def lookup_concept(events: DataFrame, value_col: str, targets: DataFrame, out_col: str) -> DataFrame:
    """Left-join a code lookup; unmatched values get concept 0, matches multiply rows."""
    t = targets.withColumnRenamed("source_code", f"__{out_col}_code").withColumnRenamed(
        "target_concept_id", out_col)
    out = events.join(t, F.col(value_col) == F.col(f"__{out_col}_code"), "left").drop(f"__{out_col}_code")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0).cast("bigint")))


def vocabulary_info(concept: DataFrame) -> DataFrame:
    """Per vocabulary: concepts, standard concepts and invalid concepts."""
    return concept.groupBy("vocabulary_id").agg(
        F.count(F.lit(1)).alias("concept_count"),
        F.count(F.when(F.col("standard_concept") == "S", 1)).alias("standard_count"),
        F.count(F.when(F.col("invalid_reason").isNotNull(), 1)).alias("invalid_count"),
    )
