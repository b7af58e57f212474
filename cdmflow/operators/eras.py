"""Condition and drug eras: continuous spans of one concept per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.operators.ids import dense_ids
from cdmflow.operators.intervals import merge_intervals

CONDITION_ERA_GAP_DAYS = 30
DRUG_ERA_GAP_DAYS = 30


def condition_era(condition_occurrence: DataFrame, gap_days: int = CONDITION_ERA_GAP_DAYS) -> DataFrame:
    """Occurrences of one concept merged across gaps of up to ``gap_days``.

    A missing end is the start plus one day; rows ending before they start
    are left out. Concept 0 (unmapped) is kept as its own concept.
    """
    rows = condition_occurrence.select(
        "person_id", "condition_concept_id",
        F.col("condition_start_date").alias("__start"),
        F.coalesce(F.col("condition_end_date"), F.date_add("condition_start_date", 1)).alias("__end"))
    eras = merge_intervals(rows, ["person_id", "condition_concept_id"], "__start", "__end", gap_days,
                           "condition_era_start_date", "condition_era_end_date",
                           "condition_occurrence_count")
    order = [F.col(c).asc_nulls_last() for c in ("person_id", "condition_concept_id", "condition_era_start_date")]
    return dense_ids(eras, "condition_era_id", order)


def ingredient_exposures(drug_exposure: DataFrame, concept_ancestor: DataFrame, concept: DataFrame) -> DataFrame:
    """Exposures rolled up to each RxNorm ingredient ancestor, ends imputed.

    Unmapped drugs (concept 0) and negative supplies drop. A combination drug
    gives one row per ingredient. The end is the exposure's end, else the
    start plus a non-zero supply, else the start plus one day.
    """
    ingredients = concept.filter((F.col("vocabulary_id") == "RxNorm")
                                 & (F.col("concept_class_id") == "Ingredient")).select(
        F.col("concept_id").alias("__ingredient"))
    ancestry = concept_ancestor.join(ingredients, F.col("ancestor_concept_id") == F.col("__ingredient"),
                                     "left_semi").select("ancestor_concept_id", "descendant_concept_id")
    exposures = drug_exposure.filter((F.col("drug_concept_id") != 0)
                                     & (F.coalesce(F.col("days_supply"), F.lit(0)) >= 0))
    rolled = exposures.join(ancestry, F.col("drug_concept_id") == F.col("descendant_concept_id"))
    start = F.col("drug_exposure_start_date")
    supply_end = F.when(F.col("days_supply") != 0, F.date_add(start, F.col("days_supply")))
    return rolled.select(
        "person_id",
        F.col("ancestor_concept_id").alias("ingredient_concept_id"),
        start.alias("start_date"),
        F.coalesce(F.col("drug_exposure_end_date"), supply_end, F.date_add(start, 1)).alias("end_date"))


def drug_sub_exposures(exposures: DataFrame, as_written: bool = False) -> DataFrame:
    """Overlapping or touching exposures merged, with days actually covered.

    ``as_written`` negates the days exposed, as the original SQL does.
    """
    subs = merge_intervals(exposures, ["person_id", "ingredient_concept_id"], "start_date", "end_date", 0,
                           "sub_exposure_start_date", "sub_exposure_end_date", "drug_exposure_count")
    start, end = "sub_exposure_start_date", "sub_exposure_end_date"
    days = F.datediff(start, end) if as_written else F.datediff(end, start)
    return subs.withColumn("days_exposed", days)


def drug_era(sub_exposures: DataFrame, gap_days: int = DRUG_ERA_GAP_DAYS, as_written: bool = False) -> DataFrame:
    """Sub-exposures merged across gaps of up to ``gap_days``.

    gap_days of an era is its length minus the days exposed in it, so
    overlapping supplies never extend an era. ``as_written`` negates it, as
    the original SQL does.
    """
    eras = merge_intervals(
        sub_exposures, ["person_id", "ingredient_concept_id"], "sub_exposure_start_date",
        "sub_exposure_end_date", gap_days, "drug_era_start_date", "drug_era_end_date", None,
        ("drug_exposure_count", "days_exposed"))
    start, end = "drug_era_start_date", "drug_era_end_date"
    length = F.datediff(start, end) if as_written else F.datediff(end, start)
    eras = eras.select(
        "person_id", F.col("ingredient_concept_id").alias("drug_concept_id"), start, end,
        F.col("drug_exposure_count").cast("bigint").alias("drug_exposure_count"),
        (length - F.col("days_exposed")).cast("bigint").alias("gap_days"))
    order = [F.col(c).asc_nulls_last() for c in ("person_id", "drug_concept_id", "drug_era_start_date")]
    return dense_ids(eras, "drug_era_id", order)


def dose_era(drug_exposure: DataFrame, drug_strength: DataFrame, gap_days: int = DRUG_ERA_GAP_DAYS) -> DataFrame:
    """Spans in which a person takes one dose of an ingredient, across gaps of up to ``gap_days``.

    Only strengths that are valid and given as an amount with a unit count:
    exposures hold no quantity, so a concentration gives no dose. Eras of
    different doses of an ingredient may overlap.
    """
    strengths = drug_strength.filter(
        F.col("invalid_reason").isNull() & F.col("amount_value").isNotNull() & F.col("amount_unit_concept_id").isNotNull()).select(
        F.col("drug_concept_id").alias("__drug"), "ingredient_concept_id", F.col("amount_unit_concept_id").alias("unit_concept_id"),
        F.col("amount_value").alias("dose_value"))
    exposures = drug_exposure.filter((F.col("drug_concept_id") != 0) & (F.col("days_supply") >= 0)).select(
        "person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date")
    doses = exposures.join(strengths, F.col("drug_concept_id") == F.col("__drug")).drop("drug_concept_id", "__drug")
    keys = ["person_id", "ingredient_concept_id", "unit_concept_id", "dose_value"]
    spans = merge_intervals(doses, keys, "drug_exposure_start_date", "drug_exposure_end_date", gap_days,
                            "dose_era_start_date", "dose_era_end_date", None)
    rows = spans.withColumnRenamed("ingredient_concept_id", "drug_concept_id")
    order = [F.col(c).asc_nulls_last() for c in ("person_id", "drug_concept_id", "unit_concept_id", "dose_value", "dose_era_start_date")]
    return dense_ids(rows, "dose_era_id", order)
