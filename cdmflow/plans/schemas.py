"""Table definitions of OMOP CDM 5.4, the vocabulary and the profile results.

Each definition lists columns in their standard order as ``name type``:
``int``, ``long``, ``str`` or ``str(n)`` (n = maximum length), ``date``,
``ts`` (timestamp), ``decimal``; a trailing ``!`` marks NOT NULL.

Spark types: integer columns named ``*_id`` hold ids and concept ids, which
are 64-bit here, so they become ``bigint``; other integers stay ``int``.
Unscaled NUMERIC becomes ``decimal(38,18)``, except parsed measurement and
observation values, kept as ``double`` so any parsed number fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CDM_DEFINITIONS = {
    "person": "person_id int!, gender_concept_id int!, year_of_birth int!, month_of_birth int, day_of_birth int, birth_datetime ts, race_concept_id int!, ethnicity_concept_id int!, location_id int, provider_id int, care_site_id int, person_source_value str(50), gender_source_value str(50), gender_source_concept_id int, race_source_value str(50), race_source_concept_id int, ethnicity_source_value str(50), ethnicity_source_concept_id int",
    "observation_period": "observation_period_id int!, person_id int!, observation_period_start_date date!, observation_period_end_date date!, period_type_concept_id int!",
    "visit_occurrence": "visit_occurrence_id int!, person_id int!, visit_concept_id int!, visit_start_date date!, visit_start_datetime ts, visit_end_date date!, visit_end_datetime ts, visit_type_concept_id int!, provider_id int, care_site_id int, visit_source_value str(50), visit_source_concept_id int, admitted_from_concept_id int, admitted_from_source_value str(50), discharged_to_concept_id int, discharged_to_source_value str(50), preceding_visit_occurrence_id int",
    "visit_detail": "visit_detail_id int!, person_id int!, visit_detail_concept_id int!, visit_detail_start_date date!, visit_detail_start_datetime ts, visit_detail_end_date date!, visit_detail_end_datetime ts, visit_detail_type_concept_id int!, provider_id int, care_site_id int, visit_detail_source_value str(50), visit_detail_source_concept_id int, admitted_from_concept_id int, admitted_from_source_value str(50), discharged_to_source_value str(50), discharged_to_concept_id int, preceding_visit_detail_id int, parent_visit_detail_id int, visit_occurrence_id int!",
    "condition_occurrence": "condition_occurrence_id int!, person_id int!, condition_concept_id int!, condition_start_date date!, condition_start_datetime ts, condition_end_date date, condition_end_datetime ts, condition_type_concept_id int!, condition_status_concept_id int, stop_reason str(20), provider_id int, visit_occurrence_id int, visit_detail_id int, condition_source_value str(50), condition_source_concept_id int, condition_status_source_value str(50)",
    "drug_exposure": "drug_exposure_id int!, person_id int!, drug_concept_id int!, drug_exposure_start_date date!, drug_exposure_start_datetime ts, drug_exposure_end_date date!, drug_exposure_end_datetime ts, verbatim_end_date date, drug_type_concept_id int!, stop_reason str(20), refills int, quantity decimal, days_supply int, sig str, route_concept_id int, lot_number str(50), provider_id int, visit_occurrence_id int, visit_detail_id int, drug_source_value str(50), drug_source_concept_id int, route_source_value str(50), dose_unit_source_value str(50)",
    "procedure_occurrence": "procedure_occurrence_id int!, person_id int!, procedure_concept_id int!, procedure_date date!, procedure_datetime ts, procedure_end_date date, procedure_end_datetime ts, procedure_type_concept_id int!, modifier_concept_id int, quantity int, provider_id int, visit_occurrence_id int, visit_detail_id int, procedure_source_value str(50), procedure_source_concept_id int, modifier_source_value str(50)",
    "device_exposure": "device_exposure_id int!, person_id int!, device_concept_id int!, device_exposure_start_date date!, device_exposure_start_datetime ts, device_exposure_end_date date, device_exposure_end_datetime ts, device_type_concept_id int!, unique_device_id str(255), production_id str(255), quantity int, provider_id int, visit_occurrence_id int, visit_detail_id int, device_source_value str(50), device_source_concept_id int, unit_concept_id int, unit_source_value str(50), unit_source_concept_id int",
    "measurement": "measurement_id int!, person_id int!, measurement_concept_id int!, measurement_date date!, measurement_datetime ts, measurement_time str(10), measurement_type_concept_id int!, operator_concept_id int, value_as_number decimal, value_as_concept_id int, unit_concept_id int, range_low decimal, range_high decimal, provider_id int, visit_occurrence_id int, visit_detail_id int, measurement_source_value str(50), measurement_source_concept_id int, unit_source_value str(50), unit_source_concept_id int, value_source_value str(50), measurement_event_id int, meas_event_field_concept_id int",
    "observation": "observation_id int!, person_id int!, observation_concept_id int!, observation_date date!, observation_datetime ts, observation_type_concept_id int!, value_as_number decimal, value_as_string str(60), value_as_concept_id int, qualifier_concept_id int, unit_concept_id int, provider_id int, visit_occurrence_id int, visit_detail_id int, observation_source_value str(50), observation_source_concept_id int, unit_source_value str(50), qualifier_source_value str(50), value_source_value str(50), observation_event_id int, obs_event_field_concept_id int",
    "death": "person_id int!, death_date date!, death_datetime ts, death_type_concept_id int, cause_concept_id int, cause_source_value str(50), cause_source_concept_id int",
    "note": "note_id int!, person_id int!, note_date date!, note_datetime ts, note_type_concept_id int!, note_class_concept_id int!, note_title str(250), note_text str!, encoding_concept_id int!, language_concept_id int!, provider_id int, visit_occurrence_id int, visit_detail_id int, note_source_value str(50), note_event_id int, note_event_field_concept_id int",
    "note_nlp": "note_nlp_id int!, note_id int!, section_concept_id int, snippet str(250), offset str(50), lexical_variant str(250)!, note_nlp_concept_id int, note_nlp_source_concept_id int, nlp_system str(250), nlp_date date!, nlp_datetime ts, term_exists str(1), term_temporal str(50), term_modifiers str(2000)",
    "specimen": "specimen_id int!, person_id int!, specimen_concept_id int!, specimen_type_concept_id int!, specimen_date date!, specimen_datetime ts, quantity decimal, unit_concept_id int, anatomic_site_concept_id int, disease_status_concept_id int, specimen_source_id str(50), specimen_source_value str(50), unit_source_value str(50), anatomic_site_source_value str(50), disease_status_source_value str(50)",
    "fact_relationship": "domain_concept_id_1 int!, fact_id_1 int!, domain_concept_id_2 int!, fact_id_2 int!, relationship_concept_id int!",
    "location": "location_id int!, address_1 str(50), address_2 str(50), city str(50), state str(2), zip str(9), county str(20), location_source_value str(50), country_concept_id int, country_source_value str(80), latitude decimal, longitude decimal",
    "care_site": "care_site_id int!, care_site_name str(255), place_of_service_concept_id int, location_id int, care_site_source_value str(50), place_of_service_source_value str(50)",
    "provider": "provider_id int!, provider_name str(255), npi str(20), dea str(20), specialty_concept_id int, care_site_id int, year_of_birth int, gender_concept_id int, provider_source_value str(50), specialty_source_value str(50), specialty_source_concept_id int, gender_source_value str(50), gender_source_concept_id int",
    "payer_plan_period": "payer_plan_period_id int!, person_id int!, payer_plan_period_start_date date!, payer_plan_period_end_date date!, payer_concept_id int, payer_source_value str(50), payer_source_concept_id int, plan_concept_id int, plan_source_value str(50), plan_source_concept_id int, sponsor_concept_id int, sponsor_source_value str(50), sponsor_source_concept_id int, family_source_value str(50), stop_reason_concept_id int, stop_reason_source_value str(50), stop_reason_source_concept_id int",
    "cost": "cost_id int!, cost_event_id int!, cost_domain_id str(20)!, cost_type_concept_id int!, currency_concept_id int, total_charge decimal, total_cost decimal, total_paid decimal, paid_by_payer decimal, paid_by_patient decimal, paid_patient_copay decimal, paid_patient_coinsurance decimal, paid_patient_deductible decimal, paid_by_primary decimal, paid_ingredient_cost decimal, paid_dispensing_fee decimal, payer_plan_period_id int, amount_allowed decimal, revenue_code_concept_id int, revenue_code_source_value str(50), drg_concept_id int, drg_source_value str(3)",
    "drug_era": "drug_era_id int!, person_id int!, drug_concept_id int!, drug_era_start_date date!, drug_era_end_date date!, drug_exposure_count int, gap_days int",
    "dose_era": "dose_era_id int!, person_id int!, drug_concept_id int!, unit_concept_id int!, dose_value decimal!, dose_era_start_date date!, dose_era_end_date date!",
    "condition_era": "condition_era_id int!, person_id int!, condition_concept_id int!, condition_era_start_date date!, condition_era_end_date date!, condition_occurrence_count int",
    "episode": "episode_id int!, person_id int!, episode_concept_id int!, episode_start_date date!, episode_start_datetime ts, episode_end_date date, episode_end_datetime ts, episode_parent_id int, episode_number int, episode_object_concept_id int!, episode_type_concept_id int!, episode_source_value str(50), episode_source_concept_id int",
    "episode_event": "episode_id int!, event_id int!, episode_event_field_concept_id int!",
    "metadata": "metadata_id int!, metadata_concept_id int!, metadata_type_concept_id int!, name str(250)!, value_as_string str(250), value_as_concept_id int, value_as_number decimal, metadata_date date, metadata_datetime ts",
    "cdm_source": "cdm_source_name str(255)!, cdm_source_abbreviation str(25)!, cdm_holder str(255)!, source_description str, source_documentation_reference str(255), cdm_etl_reference str(255), source_release_date date!, cdm_release_date date!, cdm_version str(10), cdm_version_concept_id int!, vocabulary_version str(20)!",
}

VOCABULARY_DEFINITIONS = {
    "concept": "concept_id int!, concept_name str(255)!, domain_id str(20)!, vocabulary_id str(20)!, concept_class_id str(20)!, standard_concept str(1), concept_code str(50)!, valid_start_date date!, valid_end_date date!, invalid_reason str(1)",
    "vocabulary": "vocabulary_id str(20)!, vocabulary_name str(255)!, vocabulary_reference str(255), vocabulary_version str(255), vocabulary_concept_id int!",
    "domain": "domain_id str(20)!, domain_name str(255)!, domain_concept_id int!",
    "concept_class": "concept_class_id str(20)!, concept_class_name str(255)!, concept_class_concept_id int!",
    "concept_relationship": "concept_id_1 int!, concept_id_2 int!, relationship_id str(20)!, valid_start_date date!, valid_end_date date!, invalid_reason str(1)",
    "relationship": "relationship_id str(20)!, relationship_name str(255)!, is_hierarchical str(1)!, defines_ancestry str(1)!, reverse_relationship_id str(20)!, relationship_concept_id int!",
    "concept_synonym": "concept_id int!, concept_synonym_name str(1000)!, language_concept_id int!",
    "concept_ancestor": "ancestor_concept_id int!, descendant_concept_id int!, min_levels_of_separation int!, max_levels_of_separation int!",
    "source_to_concept_map": "source_code str(50)!, source_concept_id int!, source_vocabulary_id str(20)!, source_code_description str(255), target_concept_id int!, target_vocabulary_id str(20)!, valid_start_date date!, valid_end_date date!, invalid_reason str(1)",
    "cohort": "cohort_definition_id int!, subject_id int!, cohort_start_date date!, cohort_end_date date!",
    "cohort_definition": "cohort_definition_id int!, cohort_definition_name str(255)!, cohort_definition_description str, definition_type_concept_id int!, cohort_definition_syntax str, subject_concept_id int!, cohort_initiation_date date",
    "drug_strength": "drug_concept_id int!, ingredient_concept_id int!, amount_value decimal, amount_unit_concept_id int, numerator_value decimal, numerator_unit_concept_id int, denominator_value decimal, denominator_unit_concept_id int, box_size int, valid_start_date date!, valid_end_date date!, invalid_reason str(1)",
}

# Profiling result tables, under the standard names that result viewers read.
RESULTS_DEFINITIONS = {
    "achilles_analysis": "analysis_id int, analysis_name str, stratum_1_name str, stratum_2_name str, stratum_3_name str, stratum_4_name str, stratum_5_name str, is_default str, category str",
    "achilles_heel_results": "analysis_id int, achilles_heel_warning str(255), rule_id int, record_count decimal",
    "achilles_results": "analysis_id int, stratum_1 str, stratum_2 str, stratum_3 str, stratum_4 str, stratum_5 str, count_value long",
    "achilles_results_derived": "analysis_id int, stratum_1 str(255), stratum_2 str(255), statistic_value decimal, measure_id str",
    "achilles_results_dist": "analysis_id int, stratum_1 str, stratum_2 str, stratum_3 str, stratum_4 str, stratum_5 str, count_value long, min_value decimal, max_value decimal, avg_value decimal, stdev_value decimal, median_value decimal, p10_value decimal, p25_value decimal, p75_value decimal, p90_value decimal",
    "achilles_result_concept_count": "concept_id str, record_count decimal, descendant_record_count decimal",
}

# Numeric columns holding parsed values: doubles rather than decimals.
DOUBLE_COLUMNS = {("measurement", "value_as_number"), ("observation", "value_as_number")}
# Date pairs [start, end] per table, for interval checks.
DATE_PAIRS = {
    "observation_period": [("observation_period_start_date", "observation_period_end_date")],
    "visit_occurrence": [("visit_start_date", "visit_end_date")],
    "visit_detail": [("visit_detail_start_date", "visit_detail_end_date")],
    "condition_occurrence": [("condition_start_date", "condition_end_date")],
    "drug_exposure": [("drug_exposure_start_date", "drug_exposure_end_date")],
    "procedure_occurrence": [("procedure_date", "procedure_end_date")],
    "device_exposure": [("device_exposure_start_date", "device_exposure_end_date")],
    "condition_era": [("condition_era_start_date", "condition_era_end_date")],
    "drug_era": [("drug_era_start_date", "drug_era_end_date")],
    "dose_era": [("dose_era_start_date", "dose_era_end_date")],
}


_SPARK_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(38,18)": T.DecimalType(38, 18), "double": T.DoubleType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str        # Spark SQL type name
    nullable: bool
    max_length: int | None


def _spark_type(table: str, name: str, kind: str) -> str:
    if kind == "int":
        return "bigint" if name.endswith("_id") or "_id_" in name else "int"
    if kind == "long":
        return "bigint"
    if kind.startswith("str"):
        return "string"
    if kind == "date":
        return "date"
    if kind == "ts":
        return "timestamp_ntz"
    if kind == "decimal":
        return "double" if (table, name) in DOUBLE_COLUMNS else "decimal(38,18)"
    raise ValueError(f"unknown column kind {kind}")


def parse_definition(table: str, text: str) -> list[Column]:
    columns = []
    for part in text.split(","):
        name, kind = part.strip().split()
        required = kind.endswith("!")
        kind = kind.rstrip("!")
        length = int(kind[4:-1]) if kind.startswith("str(") else None
        columns.append(Column(name, _spark_type(table, name, kind), not required, length))
    return columns


def columns_of(table: str) -> list[Column]:
    for group in (CDM_DEFINITIONS, VOCABULARY_DEFINITIONS, RESULTS_DEFINITIONS):
        if table in group:
            return parse_definition(table, group[table])
    raise KeyError(f"no definition for table {table}")


def struct_of(table: str) -> T.StructType:
    """The Spark schema of a defined table, lengths kept in field metadata."""
    fields = []
    for c in columns_of(table):
        meta = {"max_length": c.max_length} if c.max_length else {}
        fields.append(T.StructField(c.name, _SPARK_TYPES[c.data_type], c.nullable, meta))
    return T.StructType(fields)


GROUPS = {"cdm": CDM_DEFINITIONS, "vocabulary": VOCABULARY_DEFINITIONS, "results": RESULTS_DEFINITIONS}


def create_tables(spark, store, group: str, schema: str | None = None) -> list[str]:
    """Create every table of ``group`` ('cdm', 'vocabulary', 'results') empty and typed.

    Tables the store already holds are left as they are. Returns the names
    of the tables created.
    """
    created = []
    for table in GROUPS[group]:
        if store.has_table(spark, table, schema):
            continue
        store.write(spark.createDataFrame([], struct_of(table)), table, schema, mode="ignore")
        created.append(table)
    return created


KINDS = {"int": "integer", "bigint": "integer", "string": "text", "date": "date", "timestamp_ntz": "timestamp"}


def table_columns(spark, store, schema: str | None = None):
    """Every defined column of every table in a store, with the table's number of rows."""
    rows, counts = [], []
    for table in (t for group in GROUPS.values() for t in group):
        if store.has_table(spark, table, schema):
            rows += [(table, c.name.lower(), i, KINDS.get(c.data_type, "number"), not c.nullable) for i, c in enumerate(columns_of(table), 1)]
            counts.append((table, store.read(spark, table, schema).count()))
    found = spark.createDataFrame(rows, "table_name string, column_name string, column_position int, kind string, required boolean")
    return found.join(spark.createDataFrame(counts, "table_name string, table_rows bigint"), "table_name")
