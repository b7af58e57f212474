"""Clinical fact tables: one pattern with different code rules.

Each source row is matched to standard concepts of one domain (the target
concept's domain picks the output table) and to its own source concept,
then given its person, chosen visit and provider. Code lookups go first:
the narrowed maps are small, so unmapped rows are dropped before the large
joins on patient and encounter.

Several matching map rows multiply a row by design (a code with two
standard targets gives two facts); nothing is deduplicated silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmflow.functions.columns import at_midnight, calendar_date, parse_decimal_text, typed_null
from cdmflow.operators.ids import dense_ids
from cdmflow.operators.vocabulary import (lookup_concept, map_codes, source_concepts,
                                          standard_targets)
from cdmflow.operators.visits import VISIT_DETAIL_ID_OFFSET, of_same_patient

# Type concepts recording where each kind of fact came from.
CONDITION_TYPE_CONCEPT = 38000175
DRUG_TYPE_CONCEPT = 32869
PROCEDURE_TYPE_CONCEPT = 38000267
DEVICE_TYPE_CONCEPT = 38000267
MEASUREMENT_TYPE_CONCEPT = 38000267
OBSERVATION_TYPE_CONCEPT = 38000280
DEATH_TYPE_CONCEPT = 38003566

# Encounter code of a death certification in SNOMED.
DEATH_CERTIFICATION_CODE = "308646001"


def attach_person(events: DataFrame, person_table: DataFrame, patient_col: str = "patient") -> DataFrame:
    """Inner-join persons by patient id; events of unknown persons drop."""
    people = person_table.select(F.col("person_source_value").alias("__psv"), "person_id")
    return events.join(people, F.col(patient_col) == F.col("__psv")).drop("__psv")


def attach_context(events: DataFrame, person_table: DataFrame, context: DataFrame,
                   with_provider: bool = True, patient_col: str = "patient",
                   encounter_col: str = "encounter") -> DataFrame:
    """Add person_id, visit_occurrence_id, visit_detail_id and provider_id.

    The visit is the chosen visit of the event's encounter. The provider comes
    from the encounter row of the same id and patient, and the event repeats
    once per copy of that row; an event whose encounter row has another
    patient keeps one row with no provider.
    """
    out = attach_person(events, person_table, patient_col)
    owner, same = of_same_patient(context, patient_col)
    ctx = context.select(
        F.col("encounter_id").alias("__ceid"), owner.alias("__owner"),
        F.col("encounter_copies").alias("__copies"),
        F.col("visit_occurrence_id_new").alias("visit_occurrence_id"),
        F.col("provider_id").alias("__prov"))
    out = out.join(ctx, F.col(encounter_col) == F.col("__ceid"), "left")
    out = out.withColumn("visit_detail_id", F.col("visit_occurrence_id") + VISIT_DETAIL_ID_OFFSET)
    if with_provider:
        out = (out.withColumn("provider_id", F.when(same, F.col("__prov")))
               .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.when(same, F.col("__copies")).otherwise(1))))
               .drop("__copy"))
    return out.drop("__ceid", "__owner", "__copies", "__prov")


def stage_conditions(conditions: DataFrame, person_table: DataFrame, context: DataFrame) -> DataFrame:
    """Diagnoses of known persons with their chosen visit, before code mapping."""
    out = attach_context(conditions.select("patient", "encounter", "code", "start", "stop"),
                         person_table, context, with_provider=False)
    return out.select("person_id", "code", F.col("start").cast("date").alias("start"),
                      F.col("stop").cast("date").alias("stop"),
                      F.col("visit_occurrence_id").alias("visit_occurrence_id_new"))


def condition_occurrence(staged: DataFrame, standard_map: DataFrame, source_map: DataFrame) -> DataFrame:
    mapped = map_codes(staged, "code",
                       standard_targets(standard_map, "Condition", "SNOMED", "SNOMED"),
                       source_concepts(source_map, "SNOMED", "Condition"))
    rows = mapped.select(
        "person_id",
        F.col("target_concept_id").alias("condition_concept_id"),
        F.col("start").alias("condition_start_date"),
        at_midnight("start").alias("condition_start_datetime"),
        F.col("stop").alias("condition_end_date"),
        at_midnight("stop").alias("condition_end_datetime"),
        F.lit(CONDITION_TYPE_CONCEPT).alias("condition_type_concept_id"),
        F.lit(0).alias("condition_status_concept_id"),
        typed_null("string").alias("stop_reason"),
        typed_null("string").alias("condition_status_source_value"),
        typed_null("bigint").alias("provider_id"),
        F.col("visit_occurrence_id_new").alias("visit_occurrence_id"),
        (F.col("visit_occurrence_id_new") + VISIT_DETAIL_ID_OFFSET).alias("visit_detail_id"),
        F.col("code").alias("condition_source_value"),
        F.col("source_concept_id").alias("condition_source_concept_id"),
    )
    return dense_ids(rows, "condition_occurrence_id")


def _drug_rows(events: DataFrame, vocabulary: str, standard_map: DataFrame, source_map: DataFrame,
               person_table: DataFrame, context: DataFrame, start: str, stop: str | None,
               as_written: bool = False) -> DataFrame:
    mapped = map_codes(events, "code", standard_targets(standard_map, "Drug", vocabulary),
                       source_concepts(source_map, vocabulary))
    rows = attach_context(mapped, person_table, context)
    start_date = calendar_date(start)
    if stop is not None:
        end_date = calendar_date(F.coalesce(F.col(stop), F.col(start)))
        verbatim = calendar_date(stop)
        # As written, the original SQL takes the difference the other way round.
        days = F.datediff(start_date, end_date) if as_written else F.datediff(end_date, start_date)
        supply = F.when(F.col(stop).isNull(), F.lit(0)).otherwise(days)
    else:
        end_date, verbatim, supply = start_date, typed_null("date"), F.lit(0)
    return rows.select(
        "person_id",
        F.col("target_concept_id").alias("drug_concept_id"),
        start_date.alias("drug_exposure_start_date"),
        F.col(start).cast("timestamp_ntz").alias("drug_exposure_start_datetime"),
        end_date.alias("drug_exposure_end_date"),
        F.coalesce(F.col(stop or start), F.col(start)).cast("timestamp_ntz").alias("drug_exposure_end_datetime"),
        verbatim.alias("verbatim_end_date"),
        F.lit(DRUG_TYPE_CONCEPT).alias("drug_type_concept_id"),
        supply.cast("int").alias("days_supply"),
        F.lit(0).alias("refills"),
        F.lit(0).cast("decimal(38,18)").alias("quantity"),
        F.lit(0).alias("route_concept_id"),
        F.lit("0").alias("lot_number"),
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("drug_source_value"),
        F.col("source_concept_id").alias("drug_source_concept_id"),
    )


def drug_exposure(medications: DataFrame, immunizations: DataFrame, standard_map: DataFrame,
                  source_map: DataFrame, person_table: DataFrame, context: DataFrame,
                  as_written: bool = False) -> DataFrame:
    """Prescriptions (RxNorm) and immunizations (CVX) as drug exposures.

    ``as_written`` computes days_supply as start minus end, as the original
    SQL does, which makes it negative for every multi-day prescription.
    """
    meds = _drug_rows(medications.select("patient", "encounter", "code", "start", "stop"), "RxNorm",
                      standard_map, source_map, person_table, context, "start", "stop", as_written)
    shots = _drug_rows(immunizations.select("patient", "encounter", "code", "date"), "CVX",
                       standard_map, source_map, person_table, context, "date", None)
    return dense_ids(meds.unionByName(shots), "drug_exposure_id")


def procedure_occurrence(procedures: DataFrame, standard_map: DataFrame, source_map: DataFrame,
                         person_table: DataFrame, context: DataFrame) -> DataFrame:
    mapped = map_codes(procedures.select("patient", "encounter", "code", "start"), "code",
                       standard_targets(standard_map, "Procedure", "SNOMED", "SNOMED"),
                       source_concepts(source_map, "SNOMED"))
    rows = attach_context(mapped, person_table, context).select(
        "person_id",
        F.col("target_concept_id").alias("procedure_concept_id"),
        calendar_date("start").alias("procedure_date"),
        F.col("start").cast("timestamp_ntz").alias("procedure_datetime"),
        F.lit(PROCEDURE_TYPE_CONCEPT).alias("procedure_type_concept_id"),
        F.lit(0).alias("modifier_concept_id"),
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("procedure_source_value"),
        F.col("source_concept_id").alias("procedure_source_concept_id"),
    )
    return dense_ids(rows, "procedure_occurrence_id")


DEVICE_SOURCE_COLUMNS = "patient string, encounter string, code string, start timestamp_ntz, stop timestamp_ntz, udi string"


def device_exposure(devices: DataFrame, standard_map: DataFrame, source_map: DataFrame,
                    person_table: DataFrame, context: DataFrame) -> DataFrame:
    """Device records mapped to standard SNOMED device concepts."""
    mapped = map_codes(devices.select("patient", "encounter", "code", "start", "stop", "udi"), "code",
                       standard_targets(standard_map, "Device", "SNOMED", "SNOMED"),
                       source_concepts(source_map, "SNOMED"))
    rows = attach_context(mapped, person_table, context).select(
        "person_id",
        F.col("target_concept_id").alias("device_concept_id"),
        calendar_date("start").alias("device_exposure_start_date"),
        F.col("start").cast("timestamp_ntz").alias("device_exposure_start_datetime"),
        calendar_date("stop").alias("device_exposure_end_date"),
        F.col("stop").cast("timestamp_ntz").alias("device_exposure_end_datetime"),
        F.lit(DEVICE_TYPE_CONCEPT).alias("device_type_concept_id"),
        F.col("udi").alias("unique_device_id"),
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("device_source_value"),
        F.col("source_concept_id").alias("device_source_concept_id"),
    )
    return dense_ids(rows, "device_exposure_id")


MEASUREMENT_COLUMNS = [
    "person_id", "measurement_concept_id", "measurement_date", "measurement_datetime", "measurement_time", "measurement_type_concept_id",
    "operator_concept_id", "value_as_number", "value_as_concept_id", "unit_concept_id",
    "provider_id", "visit_occurrence_id", "visit_detail_id", "measurement_source_value",
    "measurement_source_concept_id", "unit_source_value", "value_source_value",
]


def _time_of_day(moment: str) -> list[Column]:
    """A measurement's moment, and its time as text."""
    return [F.col(moment).cast("timestamp_ntz").alias("measurement_datetime"),
            F.date_format(F.col(moment).cast("timestamp_ntz"), "HH:mm:ss").alias("measurement_time")]


def measurement_from_procedures(procedures: DataFrame, standard_map: DataFrame, source_map: DataFrame,
                                person_table: DataFrame, context: DataFrame) -> DataFrame:
    mapped = map_codes(procedures.select("patient", "encounter", "code", "start"), "code",
                       standard_targets(standard_map, "Measurement", source_vocabulary="SNOMED"),
                       source_concepts(source_map, "SNOMED"))
    return attach_context(mapped, person_table, context).select(
        "person_id",
        F.col("target_concept_id").alias("measurement_concept_id"),
        calendar_date("start").alias("measurement_date"),
        *_time_of_day("start"),
        F.lit(MEASUREMENT_TYPE_CONCEPT).alias("measurement_type_concept_id"),
        F.lit(0).alias("operator_concept_id"),
        typed_null("double").alias("value_as_number"),
        F.lit(0).cast("bigint").alias("value_as_concept_id"),
        F.lit(0).cast("bigint").alias("unit_concept_id"),
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("measurement_source_value"),
        F.col("source_concept_id").alias("measurement_source_concept_id"),
        typed_null("string").alias("unit_source_value"),
        typed_null("string").alias("value_source_value"),
    )


def measurement_from_observations(observations: DataFrame, standard_map: DataFrame, source_map: DataFrame,
                                  person_table: DataFrame, context: DataFrame, as_written: bool = False) -> DataFrame:
    """Lab observations with parsed values, unit concepts and answer concepts.

    Uses only per-row expressions and joins, so it also runs on a stream of
    observations against static maps and context.
    """
    obs = observations.select("patient", "encounter", "code", "date", "value", "units")
    mapped = map_codes(obs, "code",
                       standard_targets(standard_map, "Measurement", source_vocabulary="LOINC"),
                       source_concepts(source_map, "LOINC"), sources_optional=True)
    units = standard_targets(standard_map, target_vocabulary="UCUM", source_vocabulary="UCUM")
    answers = standard_targets(standard_map, domain="Meas value")
    looked = lookup_concept(lookup_concept(mapped, "units", units, "unit_concept_id"),
                            "value", answers, "value_as_concept_id")
    return attach_context(looked, person_table, context).select(
        "person_id",
        F.col("target_concept_id").alias("measurement_concept_id"),
        calendar_date("date").alias("measurement_date"),
        *_time_of_day("date"),
        F.lit(MEASUREMENT_TYPE_CONCEPT).alias("measurement_type_concept_id"),
        F.lit(0).alias("operator_concept_id"),
        parse_decimal_text("value", as_written).alias("value_as_number"),
        "value_as_concept_id", "unit_concept_id",
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("measurement_source_value"),
        F.col("source_concept_id").alias("measurement_source_concept_id"),
        F.col("units").alias("unit_source_value"),
        F.col("value").alias("value_source_value"),
    )


def measurement(procedures: DataFrame, observations: DataFrame, standard_map: DataFrame,
                source_map: DataFrame, person_table: DataFrame, context: DataFrame,
                as_written: bool = False) -> DataFrame:
    rows = (measurement_from_procedures(procedures, standard_map, source_map, person_table, context)
            .select(*MEASUREMENT_COLUMNS)
            .unionByName(measurement_from_observations(observations, standard_map, source_map,
                                                       person_table, context, as_written)
                         .select(*MEASUREMENT_COLUMNS)))
    return dense_ids(rows, "measurement_id")


def _observation_branch(events: DataFrame, date_col: str, vocabulary: str, standard_map: DataFrame,
                        source_map: DataFrame, person_table: DataFrame, context: DataFrame) -> DataFrame:
    mapped = map_codes(events.select("patient", "encounter", "code", F.col(date_col).alias("__date")), "code",
                       standard_targets(standard_map, "Observation", vocabulary),
                       source_concepts(source_map, vocabulary, "Observation"))
    return attach_context(mapped, person_table, context).select(
        "person_id",
        F.col("target_concept_id").alias("observation_concept_id"),
        calendar_date("__date").alias("observation_date"),
        F.col("__date").cast("timestamp_ntz").alias("observation_datetime"),
        F.lit(OBSERVATION_TYPE_CONCEPT).alias("observation_type_concept_id"),
        typed_null("double").alias("value_as_number"),
        typed_null("string").alias("value_as_string"),
        F.lit(0).cast("bigint").alias("value_as_concept_id"),
        F.lit(0).alias("qualifier_concept_id"),
        F.lit(0).cast("bigint").alias("unit_concept_id"),
        "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("code").alias("observation_source_value"),
        F.col("source_concept_id").alias("observation_source_concept_id"),
    )


def observation(conditions: DataFrame, observations: DataFrame, standard_map: DataFrame,
                source_map: DataFrame, person_table: DataFrame, context: DataFrame,
                allergies: DataFrame | None = None) -> DataFrame:
    """Observation-domain codes from diagnoses, lab observations and allergies."""
    rows = (_observation_branch(conditions, "start", "SNOMED", standard_map, source_map, person_table, context)
            .unionByName(_observation_branch(observations, "date", "LOINC", standard_map, source_map,
                                             person_table, context)))
    if allergies is not None:
        rows = rows.unionByName(_observation_branch(allergies, "start", "SNOMED", standard_map, source_map,
                                                    person_table, context))
    return dense_ids(rows, "observation_id")


def death(encounters: DataFrame, standard_map: DataFrame, person_table: DataFrame,
          death_code: str = DEATH_CERTIFICATION_CODE) -> DataFrame:
    """Deaths from death-certification encounters, cause mapped to a standard condition.

    Causes without such a mapping give no row; repeated encounters and
    several targets repeat the row.
    """
    certs = encounters.filter(F.col("code") == F.lit(death_code)).select("patient", "start", "reasoncode")
    causes = standard_map.filter(
        (F.col("source_domain_id") == "Condition") & (F.col("target_domain_id") == "Condition")
        & (F.col("source_vocabulary_id") == "SNOMED") & (F.col("target_vocabulary_id") == "SNOMED")
        & (F.col("target_standard_concept") == "S") & F.col("target_invalid_reason").isNull()
    ).select(F.col("source_code").alias("__cause_code"), "source_concept_id", "target_concept_id")
    rows = attach_person(certs.join(causes, F.col("reasoncode") == F.col("__cause_code")), person_table)
    return rows.select(
        "person_id",
        calendar_date("start").alias("death_date"),
        F.col("start").cast("timestamp_ntz").alias("death_datetime"),
        F.lit(DEATH_TYPE_CONCEPT).alias("death_type_concept_id"),
        F.col("target_concept_id").alias("cause_concept_id"),
        F.col("reasoncode").alias("cause_source_value"),
        F.col("source_concept_id").alias("cause_source_concept_id"),
    )
