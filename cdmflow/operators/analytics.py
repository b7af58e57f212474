"""Analyses over a built CDM: cohorts, prevalence, utilisation, readmissions.

Every analysis aggregates before it joins where it can, so the large fact
tables are reduced map-side and the joins move one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.operators import vocabulary as vocab
from cdmflow.operators.scans import month_of_day, running_extreme
from cdmflow.operators.visits import VISIT_CONCEPTS

INPATIENT_VISIT_CONCEPT = VISIT_CONCEPTS["inpatient"]
READMISSION_WINDOW_DAYS = 30


def top_conditions_by_age_group(person: DataFrame, condition_occurrence: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` condition concepts by distinct persons in each ten-year age group."""
    ages = (condition_occurrence.filter(F.col("condition_concept_id") != 0)
            .select("person_id", "condition_concept_id", "condition_start_date")
            .join(person.select("person_id", "year_of_birth"), "person_id")
            .select("person_id", "condition_concept_id",
                    (F.floor((F.year("condition_start_date") - F.col("year_of_birth")) / 10) * 10)
                    .cast("int").alias("age_group")))
    counts = (ages.groupBy("age_group", "condition_concept_id")
              .agg(F.countDistinct("person_id").alias("persons")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("age_group").orderBy(F.desc("persons"), F.asc("condition_concept_id"))))
    return ranked.filter(F.col("rank") <= top).select(
        "age_group", F.col("rank").cast("int").alias("rank"), "condition_concept_id", "persons")


def condition_prevalence_by_year(observation_period: DataFrame, condition_occurrence: DataFrame) -> DataFrame:
    """Persons diagnosed per concept and year against persons observed that year."""
    cases = (condition_occurrence.filter(F.col("condition_concept_id") != 0)
             .select("condition_concept_id", F.year("condition_start_date").alias("calendar_year"), "person_id")
             .groupBy("condition_concept_id", "calendar_year")
             .agg(F.countDistinct("person_id").alias("cases")))
    periods = observation_period.filter(
        F.col("observation_period_start_date").isNotNull() & F.col("observation_period_end_date").isNotNull()
        & (F.col("observation_period_start_date") <= F.col("observation_period_end_date")))
    observed = (periods.select("person_id", F.explode(F.sequence(
        F.year("observation_period_start_date"), F.year("observation_period_end_date"))).alias("calendar_year"))
        .groupBy("calendar_year").agg(F.countDistinct("person_id").alias("observed")))
    out = cases.join(observed, "calendar_year", "left").withColumn(
        "observed", F.coalesce(F.col("observed"), F.lit(0).cast("bigint")))
    return out.select(
        "condition_concept_id", F.col("calendar_year").cast("int").alias("calendar_year"), "cases", "observed",
        F.when(F.col("observed") > 0, F.col("cases") * 1000.0 / F.col("observed")).alias("prevalence_per_1000"))


def drug_utilization_by_ingredient(drug_era: DataFrame, concept: DataFrame) -> DataFrame:
    """Persons, eras, exposures and days on drug per ingredient and era start year."""
    use = drug_era.groupBy("drug_concept_id", F.year("drug_era_start_date").cast("int").alias("start_year")).agg(
        F.countDistinct("person_id").alias("persons"),
        F.count(F.lit(1)).alias("eras"),
        F.sum("drug_exposure_count").cast("bigint").alias("exposures"),
        F.sum(F.datediff("drug_era_end_date", "drug_era_start_date")).cast("bigint").alias("era_days"))
    names = concept.select(F.col("concept_id").alias("__cid"), F.col("concept_name").alias("ingredient_name"))
    return (use.join(names, F.col("drug_concept_id") == F.col("__cid"), "left")
            .select("drug_concept_id", "start_year", "ingredient_name", "persons", "eras", "exposures", "era_days"))


def inpatient_readmissions(visit_occurrence: DataFrame, window_days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Each inpatient visit with the days to the person's next inpatient admission.

    Admissions and discharges of a person's stays are laid on one day axis,
    admissions first within a day; for each discharge, the earliest admission
    among the following events is the next admission on a later day. It is a
    running minimum over following rows (split across tasks for persons with
    very many stays); no visits are paired.
    """
    stays = (visit_occurrence.filter((F.col("visit_concept_id") == INPATIENT_VISIT_CONCEPT)
                                     & F.col("visit_start_date").isNotNull() & F.col("visit_end_date").isNotNull())
             .select("visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date").distinct())
    epoch = F.lit("1970-01-01").cast("date")
    admissions = stays.select("person_id", F.datediff("visit_start_date", epoch).alias("__day"),
                              F.lit(0).alias("__discharge"),
                              F.datediff("visit_start_date", epoch).alias("__admitted"),
                              F.col("visit_occurrence_id").alias("__vid"),
                              F.lit(None).cast("bigint").alias("visit_occurrence_id"),
                              F.lit(None).cast("date").alias("visit_end_date"))
    discharges = stays.select("person_id", F.datediff("visit_end_date", epoch).alias("__day"),
                              F.lit(1).alias("__discharge"), F.lit(None).cast("int").alias("__admitted"),
                              F.col("visit_occurrence_id").alias("__vid"), "visit_occurrence_id", "visit_end_date")
    order = [F.col("__day"), F.col("__discharge"), F.col("__vid")]
    timeline = running_extreme(admissions.unionByName(discharges), ["person_id"], order, F.col("__admitted"),
                               "__next", month_of_day(F.col("__day")), kind="min", side="after")
    days = F.col("__next") - F.col("__day")
    return (timeline.filter(F.col("__discharge") == 1)
            .select("visit_occurrence_id", "person_id", "visit_end_date",
                    F.when(days <= window_days, days).cast("int").alias("days_to_readmission"))
            .withColumn("readmitted", F.col("days_to_readmission").isNotNull()))


CONCEPTS_PER_TASK = 1_000   # first concepts of a person's pairs that one task takes


def condition_cooccurrence(condition_occurrence: DataFrame, concepts_per_task: int = CONCEPTS_PER_TASK) -> DataFrame:
    """Persons having both concepts of each co-occurring pair (smaller id first).

    Occurrences are reduced to distinct (person, concept) first, so repeated
    diagnoses count once. The first concepts of a person's pairs are dealt to as
    many buckets as ``concepts_per_task`` allows, each of which meets a copy of
    the person's concepts.
    """
    held = (condition_occurrence.filter(F.col("condition_concept_id") != 0)
            .select("person_id", "condition_concept_id").distinct())
    own = F.count("*").over(Window.partitionBy("person_id"))
    held = held.withColumn("__buckets", F.ceil(own / concepts_per_task)).withColumn(
        "__bucket", F.pmod(F.xxhash64("condition_concept_id"), F.col("__buckets")))
    a = held.select("person_id", "__bucket", F.col("condition_concept_id").alias("concept_a"))
    b = held.select(F.col("person_id").alias("__pid"), F.col("condition_concept_id").alias("concept_b"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("__buckets") - 1)).alias("__b"))
    pairs = a.join(b, (F.col("person_id") == F.col("__pid")) & (F.col("__bucket") == F.col("__b"))
                   & (F.col("concept_a") < F.col("concept_b")))
    return pairs.groupBy("concept_a", "concept_b").agg(F.count(F.lit(1)).alias("persons"))


def patient_summary(person: DataFrame, visit_occurrence: DataFrame, condition_occurrence: DataFrame,
                    drug_exposure: DataFrame, procedure_occurrence: DataFrame, measurement: DataFrame,
                    observation: DataFrame, death: DataFrame) -> DataFrame:
    """Per person: record counts per table, first and last visit dates, death."""
    out = person.select("person_id")
    visits = visit_occurrence.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("visit_start_date").alias("first_visit_date"),
        F.max("visit_end_date").alias("last_visit_date"))
    out = out.join(visits, "person_id", "left")
    for name, table in (("conditions", condition_occurrence), ("drugs", drug_exposure),
                        ("procedures", procedure_occurrence), ("measurements", measurement),
                        ("observations", observation)):
        out = out.join(table.groupBy("person_id").agg(F.count(F.lit(1)).alias(name)), "person_id", "left")
    dead = death.select("person_id").distinct().withColumn("died", F.lit(True))
    out = out.join(dead, "person_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "person_id", F.coalesce("visits", zero).alias("visits"),
        *[F.coalesce(c, zero).alias(c) for c in ("conditions", "drugs", "procedures", "measurements", "observations")],
        "first_visit_date", "last_visit_date", F.coalesce("died", F.lit(False)).alias("died"))


def concept_cohort(concept_ancestor: DataFrame, observation_period: DataFrame, condition_occurrence: DataFrame,
                   cohort_definition_id: int, concept_id: int) -> DataFrame:
    """Persons from their first occurrence of a concept or any descendant.

    The cohort ends with the observation period containing the start, or on
    the start day when no period contains it.
    """
    concept_set = (concept_ancestor.filter(F.col("ancestor_concept_id") == concept_id)
                   .select(F.col("descendant_concept_id").alias("__cid"))
                   .unionByName(condition_occurrence.sparkSession.range(1).select(
                       F.lit(concept_id).cast("bigint").alias("__cid"))).distinct())
    first = (condition_occurrence.join(F.broadcast(concept_set),
                                       F.col("condition_concept_id") == F.col("__cid"), "left_semi")
             .groupBy("person_id").agg(F.min("condition_start_date").alias("cohort_start_date")))
    periods = observation_period.select(F.col("person_id").alias("__pid"), "observation_period_start_date",
                                        "observation_period_end_date")
    within = first.join(periods, (F.col("person_id") == F.col("__pid"))
                        & (F.col("observation_period_start_date") <= F.col("cohort_start_date"))
                        & (F.col("cohort_start_date") <= F.col("observation_period_end_date")), "left")
    return (within.groupBy("person_id", "cohort_start_date")
            .agg(F.max("observation_period_end_date").alias("__end"))
            .select(F.lit(cohort_definition_id).cast("bigint").alias("cohort_definition_id"),
                    F.col("person_id").alias("subject_id"), "cohort_start_date",
                    F.coalesce("__end", "cohort_start_date").alias("cohort_end_date")))


def broadest_condition_concept(concept: DataFrame, concept_ancestor: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` condition concepts with the most descendants (ties: smallest id), one row each."""
    conditions = concept.filter(F.col("domain_id") == "Condition").select(F.col("concept_id").alias("__cid"))
    counts = (concept_ancestor.filter(F.col("ancestor_concept_id") != F.col("descendant_concept_id"))
              .join(conditions, F.col("ancestor_concept_id") == F.col("__cid"), "left_semi")
              .groupBy("ancestor_concept_id").agg(F.count(F.lit(1)).alias("descendants")))
    return counts.orderBy(F.desc("descendants"), F.asc("ancestor_concept_id")).limit(n)


def visit_counts_by_month(visit_occurrence: DataFrame) -> DataFrame:
    """Visits, persons and mean length of stay per visit concept and start month."""
    return visit_occurrence.groupBy(
        "visit_concept_id", F.trunc("visit_start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("person_id").alias("persons"),
        F.avg(F.datediff("visit_end_date", "visit_start_date")).cast("double").alias("mean_length_days"))


# Code rules of the fact jobs per source table: (target domain, target
# vocabulary, source vocabulary on the standard map, source-map vocabulary,
# source-map domain, source row optional).
FACT_CODE_RULES = {
    "conditions": [("Condition", "SNOMED", "SNOMED", "SNOMED", "Condition", False),
                   ("Observation", "SNOMED", None, "SNOMED", "Observation", False)],
    "medications": [("Drug", "RxNorm", None, "RxNorm", None, False)],
    "immunizations": [("Drug", "CVX", None, "CVX", None, False)],
    "procedures": [("Procedure", "SNOMED", "SNOMED", "SNOMED", None, False),
                   ("Measurement", None, "SNOMED", "SNOMED", None, False)],
    "observations": [("Measurement", None, "LOINC", "LOINC", None, True),
                     ("Observation", "LOINC", None, "LOINC", "Observation", False)],
}


def code_targets(standard_map: DataFrame, source_map: DataFrame) -> DataFrame:
    """(table_name, code, target_concept_id) for every code a fact job maps."""
    parts = []
    for table, rules in FACT_CODE_RULES.items():
        for domain, tvocab, svocab, src_vocab, src_domain, optional in rules:
            targets = vocab.standard_targets(standard_map, domain, tvocab, svocab).select(
                F.col("source_code").alias("code"), "target_concept_id")
            if not optional:
                known = vocab.source_concepts(source_map, src_vocab, src_domain).select(
                    F.col("source_code").alias("__code"))
                targets = targets.join(known, F.col("code") == F.col("__code"), "left_semi")
            parts.append(targets.select(F.lit(table).alias("table_name"), "code", "target_concept_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("target_concept_id") != 0).distinct()


def unmapped_source_codes(records: dict[str, DataFrame], standard_map: DataFrame,
                          source_map: DataFrame) -> DataFrame:
    """Per source table and raw code: records, whether a fact job maps it, targets."""
    counts = None
    for table in FACT_CODE_RULES:
        part = records[table].groupBy("code").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(table).alias("table_name"), "code", "records")
        counts = part if counts is None else counts.unionByName(part)
    targets = (code_targets(standard_map, source_map).groupBy("table_name", "code")
               .agg(F.countDistinct("target_concept_id").alias("target_count")))
    out = counts.join(targets, ["table_name", "code"], "left")
    tc = F.coalesce(F.col("target_count"), F.lit(0).cast("bigint"))
    return out.select("table_name", "code", "records", (tc > 0).alias("mapped"), tc.alias("target_count"))


def concept_record_counts(facts: list[tuple[DataFrame, str]], concept_ancestor: DataFrame) -> DataFrame:
    """Records per concept, alone and with all its descendants."""
    counts = None
    for table, column in facts:
        part = table.groupBy(F.col(column).alias("concept_id")).agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    own = (counts.filter(F.col("concept_id").isNotNull() & (F.col("concept_id") != 0))
           .groupBy("concept_id").agg(F.sum("n").cast("bigint").alias("record_count")))
    rolled = (concept_ancestor.select("ancestor_concept_id", "descendant_concept_id")
              .join(own.select(F.col("concept_id").alias("descendant_concept_id"), "record_count"),
                    "descendant_concept_id")
              .groupBy(F.col("ancestor_concept_id").alias("concept_id"))
              .agg(F.sum("record_count").cast("bigint").alias("__descendants")))
    ancestors = concept_ancestor.select(F.col("ancestor_concept_id").alias("concept_id")).distinct() \
        .withColumn("__is_ancestor", F.lit(True))
    out = (own.join(rolled, "concept_id", "full").join(ancestors, "concept_id", "left"))
    zero = F.lit(0).cast("bigint")
    record_count = F.coalesce("record_count", zero)
    descendant = F.when(F.col("__is_ancestor"), F.coalesce("__descendants", zero)).otherwise(record_count)
    return (out.select("concept_id", record_count.alias("record_count"), descendant.alias("descendant_record_count"))
            .filter((F.col("record_count") != 0) | (F.col("descendant_record_count") != 0)))


def approx_persons_by_concept(condition_occurrence: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct persons per condition concept by HyperLogLog++ sketches.

    Each task builds a sketch per concept and only sketches are shuffled, so
    the cost does not grow with the number of persons per concept.
    """
    return condition_occurrence.groupBy("condition_concept_id").agg(
        F.approx_count_distinct("person_id", rsd=relative_sd).cast("bigint").alias("approx_persons"))


def approx_measurement_quantiles(measurement: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile per concept and unit from mergeable summaries.

    The rank error is at most n / ``accuracy`` (0.1% by default, ten times
    inside a 1% tolerance); each task keeps a summary of about ``accuracy``
    entries per (concept, unit) group, whatever the group's size.
    """
    values = measurement.filter(F.col("value_as_number").isNotNull())
    out = values.groupBy("measurement_concept_id", "unit_concept_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value_as_number", [0.5, 0.9], accuracy).alias("__q"))
    return out.select("measurement_concept_id", "unit_concept_id", "n",
                      F.col("__q")[0].alias("approx_median"), F.col("__q")[1].alias("approx_p90"))


def condition_followup(condition_occurrence: DataFrame, visit_occurrence: DataFrame) -> DataFrame:
    """Each diagnosis with the person's first visit starting on or after it.

    Diagnoses and visit starts of a person are laid on one day axis,
    diagnoses first within a day (so a visit on the diagnosis day follows
    it), and each diagnosis takes the smallest (start, visit id) among the
    following events: an as-of join forward in time, computed
    as a running minimum rather than by pairing diagnoses with visits.
    """
    epoch = F.lit("1970-01-01").cast("date")
    starts = visit_occurrence.select("person_id", "visit_occurrence_id", "visit_start_date").distinct()
    visit_events = starts.select(
        "person_id", F.datediff("visit_start_date", epoch).alias("__day"), F.lit(1).alias("__kind"),
        F.struct(F.datediff("visit_start_date", epoch).alias("day"), F.col("visit_occurrence_id").alias("vid"))
        .alias("__visit"),
        F.lit(None).cast("bigint").alias("condition_occurrence_id"),
        F.lit(None).cast("bigint").alias("condition_concept_id"),
        F.lit(None).cast("date").alias("condition_start_date"))
    diagnoses = condition_occurrence.select(
        "person_id", F.datediff("condition_start_date", epoch).alias("__day"), F.lit(0).alias("__kind"),
        F.lit(None).cast("struct<day:int,vid:bigint>").alias("__visit"),
        "condition_occurrence_id", "condition_concept_id", "condition_start_date")
    order = [F.col("__day"), F.col("__kind"), F.col("condition_occurrence_id"), F.col("__visit")]
    following = running_extreme(visit_events.unionByName(diagnoses), ["person_id"], order, F.col("__visit"),
                                "__next", month_of_day(F.col("__day")), kind="min", side="after")
    return (following.filter(F.col("__kind") == 0)
            .select("condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date",
                    F.col("__next.vid").alias("followup_visit_occurrence_id"),
                    (F.col("__next.day") - F.col("__day")).cast("int").alias("days_to_followup")))
