"""Named jobs over a folder of exported records and vocabulary.

Every job takes ``(spark, records_dir)``: ``records_dir`` holds one Parquet
table per record and vocabulary table. Jobs that produce CDM tables run the
shared build (``cdmflow.plans.build``), which stores each table once per
application under the session's shared checkpoint folder, so jobs run
one after another reuse what earlier jobs stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cdmflow.functions.columns import calendar_date, parse_decimal_text
from cdmflow.operators import analytics, closure, cohorts, intervals, model, profile, quality, visits, vocabulary
from cdmflow.plans import conform, deidentify
from cdmflow.plans.build import CDM_TABLES
from cdmflow.plans.build import CdmBuild
from cdmflow.session import fresh_path, workspace_path
from cdmflow.sources import replication
from cdmflow.sources.stores import PathStore

# Encounter code the record exporter uses for death-certification contacts.
RECORDS_DEATH_CODE = "7201038940"

_BUILDS: dict[tuple[str, str], CdmBuild] = {}


def cdm_build(spark: SparkSession, records_dir: str) -> CdmBuild:
    """The application's build over ``records_dir`` (created on first use)."""
    key = (spark.sparkContext.applicationId, records_dir)
    if key not in _BUILDS:
        slug = hashlib.sha1(records_dir.encode()).hexdigest()[:10]
        target = PathStore(workspace_path(spark, "cdm", slug))
        _BUILDS[key] = CdmBuild(spark, PathStore(records_dir), target, death_code=RECORDS_DEATH_CODE)
    return _BUILDS[key]


def _records(spark: SparkSession, records_dir: str, name: str) -> DataFrame:
    return PathStore(records_dir).read(spark, name)


def _stored(name: str, columns: list[str] | None = None):
    def job(spark: SparkSession, records_dir: str) -> DataFrame:
        df = cdm_build(spark, records_dir).table(name)
        return df.select(*columns) if columns else df
    job.__name__ = name
    job.__doc__ = f"The stored {name} table built from the records."
    return job


# -- vocabulary -----------------------------------------------------------------
source_to_standard_vocab_map = _stored("source_to_standard_vocab_map", vocabulary.MAP_COLUMNS)
source_to_source_vocab_map = _stored("source_to_source_vocab_map", vocabulary.MAP_COLUMNS)


def custom_code_map(spark: SparkSession, records_dir: str) -> DataFrame:
    """Valid local code mappings resolved against the concept table."""
    return vocabulary.custom_code_map(_records(spark, records_dir, "source_to_concept_map"),
                                      _records(spark, records_dir, "concept"))


def vocabulary_info(spark: SparkSession, records_dir: str) -> DataFrame:
    """Concept, standard and invalid counts per vocabulary."""
    return vocabulary.vocabulary_info(_records(spark, records_dir, "concept"))


# -- people -----------------------------------------------------------------------
person = _stored("person", [
    "person_id", "gender_concept_id", "year_of_birth", "month_of_birth", "day_of_birth",
    "birth_datetime", "race_concept_id", "ethnicity_concept_id", "location_id", "provider_id",
    "care_site_id", "person_source_value", "gender_source_value", "gender_source_concept_id",
    "race_source_value", "race_source_concept_id", "ethnicity_source_value",
    "ethnicity_source_concept_id"])
provider = _stored("provider", [
    "provider_id", "provider_name", "npi", "dea", "specialty_concept_id", "care_site_id",
    "year_of_birth", "gender_concept_id", "provider_source_value", "specialty_source_value",
    "specialty_source_concept_id", "gender_source_value", "gender_source_concept_id"])
observation_period = _stored("observation_period", [
    "observation_period_id", "person_id", "observation_period_start_date",
    "observation_period_end_date", "period_type_concept_id"])
death = _stored("death", [
    "person_id", "death_date", "death_datetime", "death_type_concept_id", "cause_concept_id",
    "cause_source_value", "cause_source_concept_id"])

# -- visits ------------------------------------------------------------------------


def inpatient_visits(spark: SparkSession, records_dir: str) -> DataFrame:
    """Inpatient stays chained across gaps of at most one day."""
    return visits.inpatient_visits(_records(spark, records_dir, "encounters"))


def emergency_visits(spark: SparkSession, records_dir: str) -> DataFrame:
    """Emergency and urgent-care contacts per patient, class and day."""
    return visits.emergency_visits(_records(spark, records_dir, "encounters"))


def outpatient_visits(spark: SparkSession, records_dir: str) -> DataFrame:
    """Ambulatory, wellness and outpatient contacts per patient, class and day."""
    return visits.outpatient_visits(_records(spark, records_dir, "encounters"))


all_visits = _stored("all_visits", visits.VISIT_COLUMNS + ["visit_occurrence_id"])


def assign_visit_candidates(spark: SparkSession, records_dir: str) -> DataFrame:
    """Every (encounter, containing visit candidate) pair with its priority."""
    build = cdm_build(spark, records_dir)
    return visits.assign_visit_candidates(build.source("encounters"), build.table("all_visits"))


final_visit_ids = _stored("final_visit_ids", ["encounter_id", "visit_occurrence_id_new"])
visit_occurrence = _stored("visit_occurrence", [
    "visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date",
    "visit_start_datetime", "visit_end_date", "visit_end_datetime", "visit_type_concept_id",
    "provider_id", "care_site_id", "visit_source_value", "visit_source_concept_id",
    "admitted_from_concept_id", "admitted_from_source_value", "discharged_to_concept_id",
    "discharged_to_source_value", "preceding_visit_occurrence_id"])
visit_detail = _stored("visit_detail", [
    "visit_detail_id", "person_id", "visit_detail_concept_id", "visit_detail_start_date",
    "visit_detail_end_date", "visit_detail_type_concept_id", "provider_id",
    "visit_detail_source_value", "visit_detail_source_concept_id", "preceding_visit_detail_id",
    "parent_visit_detail_id", "visit_occurrence_id"])

# -- facts -------------------------------------------------------------------------
stage_conditions = _stored("stage_conditions",
                           ["person_id", "code", "start", "stop", "visit_occurrence_id_new"])
condition_occurrence = _stored("condition_occurrence", [
    "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date",
    "condition_end_date", "condition_type_concept_id", "condition_status_concept_id", "provider_id",
    "visit_occurrence_id", "visit_detail_id", "condition_source_value", "condition_source_concept_id"])
drug_exposure = _stored("drug_exposure", [
    "drug_exposure_id", "person_id", "drug_concept_id", "drug_exposure_start_date",
    "drug_exposure_end_date", "verbatim_end_date", "drug_type_concept_id", "days_supply", "refills",
    "quantity", "route_concept_id", "lot_number", "provider_id", "visit_occurrence_id",
    "visit_detail_id", "drug_source_value", "drug_source_concept_id"])
procedure_occurrence = _stored("procedure_occurrence", [
    "procedure_occurrence_id", "person_id", "procedure_concept_id", "procedure_date",
    "procedure_datetime", "procedure_type_concept_id", "modifier_concept_id", "provider_id",
    "visit_occurrence_id", "visit_detail_id", "procedure_source_value", "procedure_source_concept_id"])
device_exposure = _stored("device_exposure")
measurement = _stored("measurement", [
    "measurement_id", "person_id", "measurement_concept_id", "measurement_date",
    "measurement_type_concept_id", "operator_concept_id", "value_as_number", "value_as_concept_id",
    "unit_concept_id", "provider_id", "visit_occurrence_id", "visit_detail_id",
    "measurement_source_value", "measurement_source_concept_id", "unit_source_value",
    "value_source_value"])
observation = _stored("observation", [
    "observation_id", "person_id", "observation_concept_id", "observation_date",
    "observation_type_concept_id", "value_as_number", "value_as_string", "value_as_concept_id",
    "qualifier_concept_id", "unit_concept_id", "provider_id", "visit_occurrence_id",
    "visit_detail_id", "observation_source_value", "observation_source_concept_id"])


def parse_measurement_value(spark: SparkSession, records_dir: str) -> DataFrame:
    """Each observation's raw value and its number when it is a plain decimal."""
    obs = _records(spark, records_dir, "observations")
    return obs.select("patient", "code", "value", parse_decimal_text("value").alias("value_as_number"))


# -- eras ----------------------------------------------------------------------------
condition_era = _stored("condition_era", [
    "condition_era_id", "person_id", "condition_concept_id", "condition_era_start_date",
    "condition_era_end_date", "condition_occurrence_count"])
drug_sub_exposures = _stored("drug_sub_exposures", [
    "person_id", "ingredient_concept_id", "sub_exposure_start_date", "sub_exposure_end_date",
    "drug_exposure_count", "days_exposed"])
drug_era = _stored("drug_era", [
    "drug_era_id", "person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date",
    "drug_exposure_count", "gap_days"])


dose_era = _stored("dose_era", [
    "dose_era_id", "person_id", "drug_concept_id", "unit_concept_id", "dose_value", "dose_era_start_date", "dose_era_end_date"])
cost = _stored("cost", ["cost_id", "cost_event_id", "cost_domain_id", "cost_type_concept_id", "total_cost"])


def merge_intervals(spark: SparkSession, records_dir: str) -> DataFrame:
    """Prescription spans per (patient, code) merged across gaps of up to 30 days."""
    meds = _records(spark, records_dir, "medications").select(
        "patient", "code", calendar_date("start").alias("start_date"),
        calendar_date("stop").alias("stop_date"))
    return intervals.merge_intervals(meds, ["patient", "code"], "start_date", "stop_date", 30)


def build_cdm(spark: SparkSession, records_dir: str) -> DataFrame:
    """Build and store every CDM and helper table; one report row per table."""
    return cdm_build(spark, records_dir).build()


# -- analyses -------------------------------------------------------------------------


def top_conditions_by_age_group(spark: SparkSession, records_dir: str) -> DataFrame:
    """Ten most common condition concepts by persons per ten-year age group."""
    build = cdm_build(spark, records_dir)
    return analytics.top_conditions_by_age_group(build.table("person"), build.table("condition_occurrence"))


def condition_prevalence_by_year(spark: SparkSession, records_dir: str) -> DataFrame:
    """Cases, observed persons and prevalence per thousand per concept and year."""
    build = cdm_build(spark, records_dir)
    return analytics.condition_prevalence_by_year(build.table("observation_period"),
                                                  build.table("condition_occurrence"))


def drug_utilization_by_ingredient(spark: SparkSession, records_dir: str) -> DataFrame:
    """Drug use per ingredient and era start year."""
    build = cdm_build(spark, records_dir)
    return analytics.drug_utilization_by_ingredient(build.table("drug_era"), build.source("concept"))


def inpatient_readmissions(spark: SparkSession, records_dir: str) -> DataFrame:
    """Inpatient visits followed by another within 30 days of discharge."""
    return analytics.inpatient_readmissions(cdm_build(spark, records_dir).table("visit_occurrence"))


def condition_cooccurrence(spark: SparkSession, records_dir: str) -> DataFrame:
    """Persons with both concepts, for every co-occurring pair of condition concepts."""
    return analytics.condition_cooccurrence(cdm_build(spark, records_dir).table("condition_occurrence"))


def patient_summary(spark: SparkSession, records_dir: str) -> DataFrame:
    """Per person: visit and fact counts, first and last visit, death."""
    b = cdm_build(spark, records_dir)
    return analytics.patient_summary(
        b.table("person"), b.table("visit_occurrence"), b.table("condition_occurrence"),
        b.table("drug_exposure"), b.table("procedure_occurrence"), b.table("measurement"),
        b.table("observation"), b.table("death"))


COHORT_DEFINITION_ID = 1


def concept_cohort(spark: SparkSession, records_dir: str) -> DataFrame:
    """Cohort of the condition concept with the most descendants; stored as ``cohort``.

    Persons enter at their first occurrence of the concept or a descendant
    and leave at the end of the observation period containing that day.
    """
    b = cdm_build(spark, records_dir)
    ancestor = b.source("concept_ancestor")
    chosen = analytics.broadest_condition_concept(b.source("concept"), ancestor).first()
    if chosen is None:
        return spark.createDataFrame([], "cohort_definition_id bigint, subject_id bigint, "
                                         "cohort_start_date date, cohort_end_date date")
    cohort = analytics.concept_cohort(ancestor, b.table("observation_period"), b.table("condition_occurrence"),
                                      COHORT_DEFINITION_ID, chosen["ancestor_concept_id"])
    b.target.write(cohort, "cohort", b.target_schema)
    return b.target.read(spark, "cohort", b.target_schema)


def condition_incidence(spark: SparkSession, records_dir: str) -> DataFrame:
    """New cases, time at risk and incidence rate per condition concept and age group."""
    b = cdm_build(spark, records_dir)
    return cohorts.condition_incidence(b.table("person"), b.table("observation_period"), b.table("condition_occurrence"))


def treatment_pathways(spark: SparkSession, records_dir: str) -> DataFrame:
    """How the persons of the broadest condition's cohort move from one drug to the next."""
    return cohorts.treatment_pathways(concept_cohort(spark, records_dir), cdm_build(spark, records_dir).table("drug_era"))


def cohort_characterization(spark: SparkSession, records_dir: str) -> DataFrame:
    """The cohorts of the two broadest condition concepts compared at entry."""
    b = cdm_build(spark, records_dir)
    ancestor, conditions = b.source("concept_ancestor"), b.table("condition_occurrence")
    chosen = [r["ancestor_concept_id"] for r in analytics.broadest_condition_concept(b.source("concept"), ancestor, 2).collect()]
    both = [analytics.concept_cohort(ancestor, b.table("observation_period"), conditions, n, concept) for n, concept in enumerate(chosen, 1)]
    none = spark.createDataFrame([], "cohort_definition_id bigint, subject_id bigint, cohort_start_date date, cohort_end_date date")
    target, comparator = [*both, none, none][:2]
    return cohorts.cohort_characterization(target, comparator, b.table("person"), conditions, b.table("drug_era"))


def cohort_survival(spark: SparkSession, records_dir: str) -> DataFrame:
    """How survival in the broadest condition's cohort falls with the days since entry, by gender."""
    b = cdm_build(spark, records_dir)
    return cohorts.cohort_survival(concept_cohort(spark, records_dir), b.table("person"), b.table("death"))


def drug_safety_signals(spark: SparkSession, records_dir: str) -> DataFrame:
    """Conditions diagnosed more often than expected within 30 days after people start a drug."""
    b = cdm_build(spark, records_dir)
    return cohorts.drug_safety_signals(b.table("drug_era"), b.table("condition_occurrence"))


def visit_counts_by_month(spark: SparkSession, records_dir: str) -> DataFrame:
    """Visits, persons and mean length of stay per visit concept and month."""
    return analytics.visit_counts_by_month(cdm_build(spark, records_dir).table("visit_occurrence"))


def unmapped_source_codes(spark: SparkSession, records_dir: str) -> DataFrame:
    """Mapping coverage per source table and raw code."""
    b = cdm_build(spark, records_dir)
    records = {name: b.source(name) for name in analytics.FACT_CODE_RULES}
    return analytics.unmapped_source_codes(records, b.table("source_to_standard_vocab_map"),
                                           b.table("source_to_source_vocab_map"))


def concept_record_counts(spark: SparkSession, records_dir: str) -> DataFrame:
    """Records per concept, alone and with its descendants, across five fact tables."""
    b = cdm_build(spark, records_dir)
    facts = [(b.table("condition_occurrence"), "condition_concept_id"),
             (b.table("drug_exposure"), "drug_concept_id"),
             (b.table("procedure_occurrence"), "procedure_concept_id"),
             (b.table("measurement"), "measurement_concept_id"),
             (b.table("observation"), "observation_concept_id")]
    return analytics.concept_record_counts(facts, b.source("concept_ancestor"))


def concept_ancestor_closure(spark: SparkSession, records_dir: str) -> DataFrame:
    """The concept ancestor table derived from 'Is a' and ingredient links."""
    return closure.concept_ancestor_closure(_records(spark, records_dir, "concept"),
                                            _records(spark, records_dir, "concept_relationship"))


def approx_persons_by_concept(spark: SparkSession, records_dir: str) -> DataFrame:
    """Estimated distinct persons per condition concept."""
    return analytics.approx_persons_by_concept(cdm_build(spark, records_dir).table("condition_occurrence"))


def approx_measurement_quantiles(spark: SparkSession, records_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of values per measurement concept and unit."""
    return analytics.approx_measurement_quantiles(cdm_build(spark, records_dir).table("measurement"))


# -- conformance, checks and profiles -------------------------------------------------------

CONFORMED_SCHEMA = "conformed"


def conformed_tables(spark: SparkSession, records_dir: str) -> dict[str, DataFrame]:
    """The fifteen built tables conformed to CDM 5.4, stored under ``conformed``."""
    b = cdm_build(spark, records_dir)
    out = {}
    for name in CDM_TABLES:
        if not b.target.has_table(spark, name, CONFORMED_SCHEMA):
            b.target.write(conform.conform(b.table(name), name), name, CONFORMED_SCHEMA)
        out[name] = b.target.read(spark, name, CONFORMED_SCHEMA)
    return out


def conform_cdm(spark: SparkSession, records_dir: str) -> DataFrame:
    """Column report of the conformed CDM tables: position, type, nullability, filled rows."""
    reports = [conform.column_report(df, name) for name, df in conformed_tables(spark, records_dir).items()]
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out


def validate_constraints(spark: SparkSession, records_dir: str) -> DataFrame:
    """Rule violations per conformed CDM table, passes included.

    Tables are conformed on the fly: each table is scanned once by the
    aggregation that counts all of its rules.
    """
    b = cdm_build(spark, records_dir)
    return quality.validate_constraints({name: conform.conform(b.table(name), name) for name in CDM_TABLES})


def _built_tables(spark: SparkSession, records_dir: str) -> dict[str, DataFrame]:
    b = cdm_build(spark, records_dir)
    return {name: b.table(name) for name in CDM_TABLES}


def validate_links(spark: SparkSession, records_dir: str) -> DataFrame:
    """Orphan person, visit, provider and concept references per CDM column."""
    b = cdm_build(spark, records_dir)
    return quality.validate_links(_built_tables(spark, records_dir), b.source("concept"))


def profile_counts(spark: SparkSession, records_dir: str) -> DataFrame:
    """Persons and records by strata over the built CDM; stored as results."""
    b = cdm_build(spark, records_dir)
    counts = profile.profile_counts(b.table("person"), b.table("visit_occurrence"),
                                    b.table("condition_occurrence"), b.table("drug_exposure"),
                                    b.table("measurement"))
    b.target.write(counts, "achilles_results", "results")
    return b.target.read(spark, "achilles_results", "results")


def profile_distribution(spark: SparkSession, records_dir: str) -> DataFrame:
    """Exact value distributions: measurement values and age at first observation."""
    b = cdm_build(spark, records_dir)
    return profile.profile_distribution(b.table("person"), b.table("observation_period"), b.table("measurement"))


def data_quality_warnings(spark: SparkSession, records_dir: str) -> DataFrame:
    """One row per failed data-quality rule over the built CDM and its checks."""
    b = cdm_build(spark, records_dir)
    return quality.data_quality_warnings(
        b.table("person"), b.table("observation_period"), b.table("visit_occurrence"), b.table("death"),
        b.table("measurement"), validate_constraints(spark, records_dir), validate_links(spark, records_dir))


def validate_source_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """Counts of data problems in the raw records before the build."""
    b = cdm_build(spark, records_dir)
    records = {name: b.source(name) for name in quality.RECORD_TABLES}
    return quality.validate_source_records(records, b.source("concept"))


# -- replication ----------------------------------------------------------------------------


def _fresh_store(spark: SparkSession, name: str) -> PathStore:
    return PathStore(fresh_path(spark, name))


def transfer_vocabulary(spark: SparkSession, records_dir: str) -> DataFrame:
    """Copy the vocabulary tables of the records folder into a new store; report rows."""
    return replication.transfer_vocabulary(spark, PathStore(records_dir), _fresh_store(spark, "vocabulary"))


def transfer_cdm(spark: SparkSession, records_dir: str) -> DataFrame:
    """Copy the CDM built from the records into a new store; report rows per table."""
    b = cdm_build(spark, records_dir)
    b.build(CDM_TABLES)
    return replication.transfer_cdm(spark, b.target, _fresh_store(spark, "cdm-copy"))


def copy_report(spark: SparkSession, records_dir: str) -> DataFrame:
    """Copy the vocabulary to a new store and compare rows read with rows stored."""
    # The records have no table of vocabulary releases; the report shows that it is missing.
    tables = ["concept", "concept_relationship", "concept_ancestor", "source_to_concept_map", "vocabulary"]
    return replication.copy_report(spark, PathStore(records_dir), _fresh_store(spark, "vocabulary"), tables)


def federated_sources(spark: SparkSession, records_dir: str) -> DataFrame:
    """Diagnoses from the records store joined to concepts from a vocabulary store of its own."""
    vocabulary_store = _fresh_store(spark, "vocabulary")
    replication.copy_tables(spark, PathStore(records_dir), vocabulary_store, ["concept"])
    return replication.federated_join(spark, PathStore(records_dir), vocabulary_store)


def deidentify_cdm(spark: SparkSession, records_dir: str, secret: str = "release-1") -> DataFrame:
    """Copy the built CDM to a new store without identities; report each person's rows and dates there.

    Pass a ``secret`` of your own for a copy that leaves the hospital.
    """
    return deidentify.deidentify_cdm(_built_tables(spark, records_dir), _fresh_store(spark, "deidentified"), secret)


def publish_cdm(spark: SparkSession, records_dir: str) -> DataFrame:
    """Publish the built CDM to a new store only if every check passes (blocked otherwise)."""
    b = cdm_build(spark, records_dir)
    failed = replication.failed_check_count(validate_constraints(spark, records_dir),
                                            validate_links(spark, records_dir))
    return replication.publish_cdm(spark, b.target, _fresh_store(spark, "published"), failed,
                                   vocabulary_store=PathStore(records_dir))


def death_risk_model(spark: SparkSession, records_dir: str) -> DataFrame:
    """One-year mortality risk per person at an index visit, from a model trained on 80% of persons."""
    b = cdm_build(spark, records_dir)
    scores, _ = model.death_risk_model(b.table("person"), b.table("visit_occurrence"),
                                       b.table("condition_occurrence"), b.table("drug_exposure"), b.table("death"))
    return scores


cdm_source = _stored("cdm_source")


def condition_followup(spark: SparkSession, records_dir: str) -> DataFrame:
    """Each diagnosis with the person's first visit on or after its date, and the days to it."""
    b = cdm_build(spark, records_dir)
    return analytics.condition_followup(b.table("condition_occurrence"), b.table("visit_occurrence"))
