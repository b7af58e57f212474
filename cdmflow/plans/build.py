"""The CDM build: every output and helper table, each built once and stored.

Tables depend on each other the way the CDM is defined: the code maps,
persons, providers and visit candidates first; the chosen visit per
encounter next; then visits and facts; then eras. ``CdmBuild.table(name)``
returns a stored table, building it (and whatever it needs) when the target
store holds no complete copy. Writing every table before the next step
reads it cuts the lineage, so a lost executor costs one step, not the whole
chain, and shared inputs such as the visit choice are computed once.

Because a table counts as present only when its write committed, rerunning
an interrupted build rebuilds exactly the missing or half-written tables.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdmflow.operators import costs, eras, facts, people, visits, vocabulary
from cdmflow.sources.stores import PathStore, TableMissing

RECORD_TABLES = ["patients", "providers", "encounters", "conditions", "medications",
                 "immunizations", "procedures", "observations", "devices", "allergies"]
VOCABULARY_TABLES = ["concept", "vocabulary", "domain", "concept_class", "concept_relationship",
                     "relationship", "concept_synonym", "concept_ancestor", "source_to_concept_map",
                     "drug_strength"]

# The fifteen CDM tables the build fills, in dependency order.
CDM_TABLES = ["person", "provider", "observation_period", "visit_occurrence", "visit_detail",
              "condition_occurrence", "drug_exposure", "procedure_occurrence", "device_exposure",
              "measurement", "observation", "death", "cdm_source", "condition_era", "drug_era"]
# Helper tables stored for later steps.
HELPER_TABLES = ["source_to_standard_vocab_map", "source_to_source_vocab_map", "all_visits",
                 "final_visit_ids", "encounter_context", "stage_conditions", "drug_sub_exposures"]


class CdmBuild:
    """Builds CDM tables from a records store into a target store.

    ``records`` holds the record tables; ``vocabulary_store`` the vocabulary
    (defaults to ``records``). ``death_code`` is the encounter code marking a
    death certification in the records. ``as_written`` reproduces three
    behaviours of the SQL this build replaces, for comparisons with its
    output: day differences taken end-to-start (negative supplies, which
    then drop out of drug eras), 'urgentcare' contacts forming no emergency
    visit while 'urgent' visits get concept 0, and measurement values cast
    without a guard (text fails the build). ``sources`` are input tables to use
    instead of the store's, and ``given`` are output tables that are built already.
    """

    def __init__(self, spark: SparkSession, records, target, vocabulary_store=None,
                 records_schema: str | None = None, vocabulary_schema: str | None = None,
                 target_schema: str | None = None, death_code: str = facts.DEATH_CERTIFICATION_CODE,
                 release_date: _dt.date | None = None, vocabulary_version: str | None = None,
                 as_written: bool = False, sources: dict[str, DataFrame] | None = None,
                 given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.records = records
        self.vocabulary_store = vocabulary_store or records
        self.records_schema = records_schema
        self.vocabulary_schema = vocabulary_schema
        self.target = target
        self.target_schema = target_schema
        self.death_code = death_code
        self.release_date = release_date
        self.vocabulary_version = vocabulary_version
        self.as_written = as_written
        self._sources: dict[str, DataFrame | None] = dict(sources or {})
        self._given = given or {}
        self.log: list[tuple[str, str, float]] = []

    # -- inputs -------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        df = self.optional_source(name)
        if df is None:
            raise TableMissing(f"input table {name} is missing")
        return df

    def optional_source(self, name: str) -> DataFrame | None:
        if name not in self._sources:
            store, schema = ((self.vocabulary_store, self.vocabulary_schema) if name in VOCABULARY_TABLES
                             else (self.records, self.records_schema))
            try:
                self._sources[name] = store.read(self.spark, name, schema)
            except TableMissing:
                self._sources[name] = None
        return self._sources[name]

    # -- stored tables --------------------------------------------------------
    def has(self, name: str) -> bool:
        return self.target.has_table(self.spark, name, self.target_schema)

    def table(self, name: str) -> DataFrame:
        """The stored table ``name``, built and written first if absent."""
        if name in self._given:
            return self._given[name]
        if not self.has(name):
            began = time.monotonic()
            df = BUILDERS[name](self)
            self.target.write(df, name, self.target_schema)
            self.log.append((name, "built", time.monotonic() - began))
        return self.target.read(self.spark, name, self.target_schema)

    def build(self, tables: list[str] | None = None) -> DataFrame:
        """Build ``tables`` (default: helpers and all CDM tables) and report them.

        One report row per table: status 'reused' when a complete copy was
        already stored, 'built' otherwise, and its row count.
        """
        wanted = tables or HELPER_TABLES + CDM_TABLES
        report = []
        # Building one table may store others, so what is there is noted first.
        complete = {name for name in wanted if self.has(name)}
        for name in wanted:
            status = "reused" if name in complete else "built"
            rows = self.table(name).count()
            report.append((name, status, rows))
        return self.spark.createDataFrame(report, "table_name string, status string, rows bigint")


def _std(b: CdmBuild) -> DataFrame:
    return b.table("source_to_standard_vocab_map")


def _src(b: CdmBuild) -> DataFrame:
    return b.table("source_to_source_vocab_map")


def _people(b: CdmBuild) -> DataFrame:
    """Persons' ids by patient, sent to all tasks while they fit, so that events needn't be shuffled by patient."""
    return vocabulary.sent_if_small(b.table("person").select("person_source_value", "person_id"), "person_source_value")


def _devices(b: CdmBuild) -> DataFrame:
    found = b.optional_source("devices")
    if found is not None:
        return found
    return b.spark.createDataFrame([], facts.DEVICE_SOURCE_COLUMNS)


BUILDERS: dict[str, Callable[[CdmBuild], DataFrame]] = {
    "source_to_standard_vocab_map": lambda b: vocabulary.source_to_standard_map(
        b.source("concept"), b.source("concept_relationship"), b.source("source_to_concept_map")),
    "source_to_source_vocab_map": lambda b: vocabulary.source_to_source_map(
        b.source("concept"), b.source("source_to_concept_map")),
    "person": lambda b: people.person(b.source("patients")),
    "provider": lambda b: people.provider(b.source("providers")),
    "observation_period": lambda b: people.observation_period(b.table("person"), b.source("encounters")),
    "cdm_source": lambda b: people.cdm_source(
        b.spark, b.optional_source("vocabulary"), release_date=b.release_date,
        vocabulary_version=b.vocabulary_version),
    "all_visits": lambda b: visits.all_visits(b.source("encounters"), b.as_written),
    "final_visit_ids": lambda b: visits.final_visit_ids(
        visits.assign_visit_candidates(b.source("encounters"), b.table("all_visits"), b.as_written)),
    "encounter_context": lambda b: visits.encounter_context(
        b.source("encounters"), b.table("final_visit_ids"), b.table("provider"), _people(b)),
    "visit_occurrence": lambda b: visits.visit_occurrence(
        b.table("all_visits"), b.table("final_visit_ids"), _people(b), b.table("encounter_context"),
        b.as_written),
    "visit_detail": lambda b: visits.visit_detail(b.table("visit_occurrence")),
    "stage_conditions": lambda b: facts.stage_conditions(
        b.source("conditions"), _people(b), b.table("encounter_context")),
    "condition_occurrence": lambda b: facts.condition_occurrence(b.table("stage_conditions"), _std(b), _src(b)),
    "drug_exposure": lambda b: facts.drug_exposure(
        b.source("medications"), b.source("immunizations"), _std(b), _src(b), _people(b),
        b.table("encounter_context"), b.as_written),
    "procedure_occurrence": lambda b: facts.procedure_occurrence(
        b.source("procedures"), _std(b), _src(b), _people(b), b.table("encounter_context")),
    "device_exposure": lambda b: facts.device_exposure(
        _devices(b), _std(b), _src(b), _people(b), b.table("encounter_context")),
    "measurement": lambda b: facts.measurement(
        b.source("procedures"), b.source("observations"), _std(b), _src(b), _people(b),
        b.table("encounter_context"), b.as_written),
    "observation": lambda b: facts.observation(
        b.source("conditions"), b.source("observations"), _std(b), _src(b), _people(b),
        b.table("encounter_context"), b.optional_source("allergies")),
    "dose_era": lambda b: eras.dose_era(b.table("drug_exposure"), b.source("drug_strength")),
    "cost": lambda b: costs.visit_costs(
        b.table("visit_occurrence"), b.table("final_visit_ids"), b.source("encounters"),
        [(b.source("medications"), "totalcost"), (b.source("immunizations"), "base_cost"), (b.source("procedures"), "base_cost")]),
    "death": lambda b: facts.death(b.source("encounters"), _std(b), _people(b), b.death_code),
    "condition_era": lambda b: eras.condition_era(b.table("condition_occurrence")),
    "drug_sub_exposures": lambda b: eras.drug_sub_exposures(eras.ingredient_exposures(
        b.table("drug_exposure"), b.source("concept_ancestor"), b.source("concept")), b.as_written),
    "drug_era": lambda b: eras.drug_era(b.table("drug_sub_exposures"), as_written=b.as_written),
}


def build_cdm(spark: SparkSession, records, target, **options) -> DataFrame:
    """Build every helper and CDM table from ``records`` into ``target``."""
    return CdmBuild(spark, records, target, **options).build()
