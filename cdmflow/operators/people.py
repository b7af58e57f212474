"""The person, provider, observation period and data-source tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.functions.columns import at_midnight, calendar_date, recode, typed_null
from cdmflow.operators.ids import dense_ids

# Standard concepts for coded demographics (gender, race, ethnicity), keyed
# by the upper-cased source text.
GENDER_CONCEPTS = {"M": 8507, "F": 8532}
RACE_CONCEPTS = {"WHITE": 8527, "BLACK": 8516, "ASIAN": 8515}
ETHNICITY_CONCEPTS = {"HISPANIC": 38003563, "NONHISPANIC": 38003564}

PROVIDER_SPECIALTY_CONCEPT = 38004446   # every provider's specialty concept
PERIOD_TYPE_CONCEPT = 44814724          # observation period from encounter records


def gender_concept(c) -> F.Column:
    return recode(F.upper(F.col(c)), GENDER_CONCEPTS, cast="int")


def person_rows(patients: DataFrame) -> DataFrame:
    """Person columns (without ids) for each patient with a gender value."""
    return patients.filter(F.col("gender").isNotNull()).select(
        gender_concept("gender").alias("gender_concept_id"),
        F.year("birthdate").alias("year_of_birth"),
        F.month("birthdate").alias("month_of_birth"),
        F.dayofmonth("birthdate").alias("day_of_birth"),
        at_midnight("birthdate").alias("birth_datetime"),
        recode(F.upper(F.col("race")), RACE_CONCEPTS, default=0, cast="int").alias("race_concept_id"),
        recode(F.upper(F.col("ethnicity")), ETHNICITY_CONCEPTS, default=0, cast="int").alias("ethnicity_concept_id"),
        typed_null("int").alias("location_id"),
        typed_null("int").alias("provider_id"),
        typed_null("int").alias("care_site_id"),
        F.col("id").alias("person_source_value"),
        F.col("gender").alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
        F.col("race").alias("race_source_value"),
        F.lit(0).alias("race_source_concept_id"),
        F.col("ethnicity").alias("ethnicity_source_value"),
        F.lit(0).alias("ethnicity_source_concept_id"),
    )


def person(patients: DataFrame) -> DataFrame:
    """One row per patient with a gender value, ids by ascending patient id."""
    return dense_ids(person_rows(patients), "person_id", [F.col("person_source_value").asc_nulls_last()])


def provider(providers: DataFrame) -> DataFrame:
    """Every provider row, ids by ascending provider id."""
    rows = providers.select(
        F.col("name").alias("provider_name"),
        typed_null("string").alias("npi"),
        typed_null("string").alias("dea"),
        F.lit(PROVIDER_SPECIALTY_CONCEPT).alias("specialty_concept_id"),
        typed_null("int").alias("care_site_id"),
        typed_null("int").alias("year_of_birth"),
        gender_concept("gender").alias("gender_concept_id"),
        F.col("id").alias("provider_source_value"),
        F.col("speciality").alias("specialty_source_value"),
        F.lit(PROVIDER_SPECIALTY_CONCEPT).alias("specialty_source_concept_id"),
        F.col("gender").alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
    )
    return dense_ids(rows, "provider_id", [F.col("provider_source_value").asc_nulls_last()])


def observation_period(person_table: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per person: earliest encounter start to latest encounter stop.

    Encounters are reduced per patient first (map-side partial aggregation),
    so the join with persons moves one row per patient.
    """
    spans = encounters.groupBy("patient").agg(
        F.min(calendar_date("start")).alias("observation_period_start_date"),
        F.max(calendar_date("stop")).alias("observation_period_end_date"))
    rows = (person_table.select("person_id", "person_source_value")
            .join(spans, F.col("person_source_value") == F.col("patient"))
            .select("person_id", "observation_period_start_date", "observation_period_end_date",
                    F.lit(PERIOD_TYPE_CONCEPT).alias("period_type_concept_id")))
    return dense_ids(rows, "observation_period_id", [F.col("person_id").asc()])


def cdm_source(spark: SparkSession, vocabulary: DataFrame | None = None,
               release_date: _dt.date | None = None, source_name: str = "synthetic patient records",
               source_abbreviation: str = "records", holder: str = "",
               description: str = "Patient records converted to the OMOP CDM",
               documentation_reference: str | None = None, etl_reference: str | None = None,
               cdm_version: str = "5.4", cdm_version_concept_id: int = 756265,
               vocabulary_version: str | None = None) -> DataFrame:
    """The one-row description of the data set.

    The vocabulary version comes from the ``vocabulary`` row whose id is the
    text 'None' when that table is given, else from ``vocabulary_version``.
    """
    release = release_date or _dt.date.today()
    described = [
        F.lit(source_name).alias("cdm_source_name"),
        F.lit(source_abbreviation).alias("cdm_source_abbreviation"),
        F.lit(holder).alias("cdm_holder"),
        F.lit(description).alias("source_description"),
        F.lit(documentation_reference).cast("string").alias("source_documentation_reference"),
        F.lit(etl_reference).cast("string").alias("cdm_etl_reference"),
        F.lit(release).alias("source_release_date"),
        F.lit(release).alias("cdm_release_date"),
        F.lit(cdm_version).alias("cdm_version"),
        F.lit(cdm_version_concept_id).alias("cdm_version_concept_id"),
    ]
    if vocabulary is not None:
        return vocabulary.filter(F.col("vocabulary_id") == "None").select(
            *described, F.col("vocabulary_version").cast("string").alias("vocabulary_version"))
    return spark.range(1).select(
        *described, F.lit(vocabulary_version).cast("string").alias("vocabulary_version"))
