"""Rolling encounters up into visits and choosing each encounter's visit.

Visit candidates come from three class groups (matched exactly):

* inpatient stays chained across gaps of at most one day;
* emergency and urgent-care contacts sharing patient, class and start day;
* ambulatory, wellness and outpatient contacts sharing the same.

Every encounter is then paired with the candidates of its patient that
contain its start day, and the best eligible pair picks its visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmflow.functions.columns import (INPATIENT_CLASSES, OUTPATIENT_CLASSES, at_midnight, calendar_date,
                                       emergency_classes, typed_null, visit_group)
from cdmflow.operators.ids import dense_ids
from cdmflow.operators.intervals import label_spans
from cdmflow.operators.vocabulary import sent_if_small

VISIT_COLUMNS = ["encounter_id", "patient", "encounterclass", "visit_start_date", "visit_end_date"]

# Visit concepts by lower-cased encounter class.
VISIT_CONCEPTS = {
    "inpatient": 9201,
    "ambulatory": 9202, "wellness": 9202, "outpatient": 9202,
    "emergency": 9203, "urgent": 9203, "urgentcare": 9203,
}
# As the original SQL codes them: 'urgentcare' (which forms no visit there)
# is emergency, 'urgent' (which does) is not coded.
VISIT_CONCEPTS_AS_WRITTEN = {
    "inpatient": 9201,
    "ambulatory": 9202, "wellness": 9202, "outpatient": 9202,
    "emergency": 9203, "urgentcare": 9203,
}
VISIT_TYPE_CONCEPT = 44818517        # visit derived from an encounter record
VISIT_DETAIL_ID_OFFSET = 1_000_000   # visit_detail ids are visit ids shifted by this


def _dated(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        F.col("id"), F.col("patient"), F.col("encounterclass"),
        calendar_date("start").alias("start_date"), calendar_date("stop").alias("stop_date"))


def inpatient_visits(encounters: DataFrame, gap_days: int = 1) -> DataFrame:
    """Inpatient chains: one candidate per distinct stay start in each chain.

    A NULL stop counts as the start day; stays ending before they start are
    left out. The candidate's end is the end of its whole chain.
    """
    stays = (_dated(encounters)
             .filter(F.col("encounterclass").isin(*INPATIENT_CLASSES))
             .withColumn("stop_date", F.coalesce("stop_date", "start_date"))
             .filter(F.col("start_date").isNotNull() & (F.col("stop_date") >= F.col("start_date"))))
    per_start = stays.groupBy("patient", "start_date").agg(
        F.min("id").alias("encounter_id"), F.max("stop_date").alias("__stop"))
    chained = label_spans(per_start, ["patient"], "start_date", "__stop", gap_days, "__chain")
    return (chained.withColumn("visit_end_date", F.max("__stop").over(Window.partitionBy("patient", "__chain")))
            .select("encounter_id", "patient", F.lit("inpatient").alias("encounterclass"),
                    F.col("start_date").alias("visit_start_date"), "visit_end_date"))


def _same_day_visits(encounters: DataFrame, classes: tuple[str, ...], drop_null_keys: bool) -> DataFrame:
    rows = _dated(encounters).filter(F.col("encounterclass").isin(*classes))
    if drop_null_keys:
        rows = rows.filter(F.col("patient").isNotNull() & F.col("encounterclass").isNotNull()
                           & F.col("start_date").isNotNull())
    return (rows.groupBy("patient", "encounterclass", "start_date")
            .agg(F.min("id").alias("encounter_id"), F.max("stop_date").alias("visit_end_date"))
            .select("encounter_id", "patient", "encounterclass",
                    F.col("start_date").alias("visit_start_date"), "visit_end_date"))


def emergency_visits(encounters: DataFrame, as_written: bool = False) -> DataFrame:
    """Emergency and urgent-care contacts grouped by patient, class and day."""
    return _same_day_visits(encounters, emergency_classes(as_written), drop_null_keys=True)


def outpatient_visits(encounters: DataFrame) -> DataFrame:
    """Ambulatory, wellness and outpatient contacts grouped by patient, class and day."""
    return _same_day_visits(encounters, OUTPATIENT_CLASSES, drop_null_keys=False)


def all_visits(encounters: DataFrame, as_written: bool = False) -> DataFrame:
    """All candidates, numbered by (patient, start, class, lead encounter)."""
    union = (inpatient_visits(encounters).select(*VISIT_COLUMNS)
             .unionByName(emergency_visits(encounters, as_written).select(*VISIT_COLUMNS))
             .unionByName(outpatient_visits(encounters).select(*VISIT_COLUMNS)))
    order = [F.col(c).asc_nulls_last() for c in ("patient", "visit_start_date", "encounterclass", "encounter_id")]
    numbered = dense_ids(union, "visit_occurrence_id", order)
    return numbered.select(*VISIT_COLUMNS, "visit_occurrence_id")


def _period(first: Column, month: bool) -> Column:
    return F.struct(first.alias("first"), F.lit(month).alias("month"))


def covered_periods(start: Column, end: Column) -> Column:
    """The months that lie wholly between two days, and the days between them in no such month.

    Both days belong to the span. Each day of it is in exactly one period.
    """
    none = F.array().cast("array<date>")
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    after = F.trunc(F.date_add(end, 1), "month")
    months = F.when(first < after, F.sequence(first, F.add_months(after, -1), F.expr("interval 1 month"))).otherwise(none)
    before = F.when(start < first, F.sequence(start, F.date_sub(first, 1))).otherwise(none)
    rest = F.when(after <= end, F.sequence(after, end)).otherwise(none)
    days = F.when(first < after, F.concat(before, rest)).otherwise(F.sequence(start, end))
    return F.concat(F.transform(days, lambda d: _period(d, False)), F.transform(months, lambda m: _period(m, True)))


def assign_visit_candidates(encounters: DataFrame, visits: DataFrame, as_written: bool = False) -> DataFrame:
    """Pairs of an encounter and each candidate of its patient containing its start day.

    Each candidate is entered under the whole months it covers and the days
    beside them, and each encounter is looked up under its day and its month:
    equi-joins in which an encounter meets only the candidates containing its
    day, so a patient with very many visits and encounters never compares
    every pair, and a visit of fifty years has about 600 entries. Few candidates
    cover a whole month, so these are sent to all tasks if they are small
    enough, and the encounters are shuffled for their days only. Candidates
    with a NULL end, or ending before they start, contain no day.
    """
    e = encounters.select(F.col("id").alias("encounter_id"), F.col("patient"),
                          F.col("encounterclass"), calendar_date("start").alias("__enc_start"))
    v = (visits.filter(F.col("visit_end_date") >= F.col("visit_start_date"))
         .select(F.col("patient").alias("__visit_patient"),
                 F.col("encounterclass").alias("visit_type"),
                 "visit_start_date", "visit_end_date", "visit_occurrence_id",
                 F.explode(covered_periods(F.col("visit_start_date"), F.col("visit_end_date"))).alias("__in"))
         .select("*", F.col("__in.first").alias("__first"), F.col("__in.month").alias("__month")).drop("__in"))
    days, months = v.filter(~F.col("__month")), sent_if_small(v.filter("__month"), "__visit_patient")
    same_patient = F.col("patient") == F.col("__visit_patient")
    pairs = e.join(days, same_patient & (F.col("__enc_start") == F.col("__first"))).unionByName(
        e.join(months, same_patient & (F.trunc("__enc_start", "month") == F.col("__first"))))
    enc_group = visit_group("encounterclass", as_written)
    visit_grp = visit_group("visit_type", as_written)
    eligible = (
        ((enc_group == "IP") & (visit_grp == "IP"))
        | ((enc_group == "ER") & (((visit_grp == "IP") & (F.col("visit_start_date") < F.col("__enc_start")))
                                  | ((visit_grp == "ER") & (F.col("visit_start_date") == F.col("__enc_start")))))
        | ((enc_group == "OP") & visit_grp.isin("IP", "OP")))
    eligible = F.coalesce(eligible, F.lit(False))
    return pairs.select(
        "encounter_id", "patient", "encounterclass", "visit_type", "visit_start_date",
        "visit_end_date", "visit_occurrence_id",
        F.when(eligible, F.col("visit_occurrence_id")).alias("visit_occurrence_id_new"),
        F.when(eligible & (visit_grp == "IP"), F.lit(1)).when(eligible, F.lit(2))
        .otherwise(F.lit(99)).alias("priority"))


def final_visit_ids(candidates: DataFrame) -> DataFrame:
    """The best pair per encounter: lowest priority, earliest start, smallest id.

    Expressed as a minimum over a struct, so it aggregates partially before
    the shuffle instead of sorting every encounter's pairs.
    """
    best = F.min(F.struct("priority", "visit_start_date", "visit_occurrence_id", "visit_occurrence_id_new"))
    return (candidates.groupBy("encounter_id").agg(best.alias("__best"))
            .select("encounter_id",
                    F.when(F.col("__best.priority") < 99, F.col("__best.visit_occurrence_id_new"))
                    .alias("visit_occurrence_id_new")))


def encounter_context(encounters: DataFrame, final_ids: DataFrame, provider_table: DataFrame,
                      person_table: DataFrame | None = None) -> DataFrame:
    """One row per encounter: its patient, copy count, chosen visit and provider id.

    Encounter rows sharing an id are exact copies, so they collapse into one
    row carrying the number of copies; jobs that repeat an event once per
    encounter row use that count instead of a second join. With ``person_table``
    the patient is also given by person ids (see ``of_same_patient``).
    """
    # Copies are counted where the visits are joined, so the encounters are shuffled once.
    enc = encounters.select(
        F.col("id").alias("encounter_id"), F.col("patient").alias("encounter_patient"),
        F.col("provider").alias("encounter_provider")).repartition("encounter_id").groupBy(
        "encounter_id", "encounter_patient", "encounter_provider").agg(F.count(F.lit(1)).alias("encounter_copies"))
    prov = provider_table.select("provider_source_value", "provider_id")
    columns = ["encounter_id", "encounter_patient", "encounter_copies", "visit_occurrence_id_new", "provider_id"]
    out = (enc.join(final_ids, "encounter_id", "left")
           .join(prov, F.col("encounter_provider") == F.col("provider_source_value"), "left"))
    if person_table is not None:
        people = person_table.groupBy(F.col("person_source_value").alias("encounter_patient")).agg(
            F.collect_list("person_id").alias("encounter_persons"))
        out, columns = out.join(people, "encounter_patient", "left"), [*columns, "encounter_persons"]
    return out.select(*columns)


def of_same_patient(context: DataFrame, patient_col: str) -> tuple[Column, Column]:
    """What tells an encounter's patient in ``context``, and whether a row with that as ``__owner`` has the same one.

    Person ids serve where the context has them: the rows of both sides are
    shuffled by encounter, and ids take a third of the room of patients' texts.
    """
    if "encounter_persons" in context.columns:
        return F.col("encounter_persons"), F.coalesce(F.array_contains("__owner", F.col("person_id")), F.lit(False))
    return F.col("encounter_patient"), F.coalesce(F.col("__owner") == F.col(patient_col), F.lit(False))


def visit_concept(c, as_written: bool = False) -> F.Column:
    lowered = F.lower(F.col(c))
    expr = None
    for cls, concept in (VISIT_CONCEPTS_AS_WRITTEN if as_written else VISIT_CONCEPTS).items():
        expr = F.when(lowered == cls, F.lit(concept)) if expr is None else expr.when(lowered == cls, F.lit(concept))
    return expr.otherwise(F.lit(0))


def visit_occurrence(visits: DataFrame, final_ids: DataFrame, person_table: DataFrame,
                     context: DataFrame, as_written: bool = False) -> DataFrame:
    """Chosen candidates of known persons whose lead encounter has a known provider.

    A candidate repeats once per copy of its lead encounter row. The previous
    visit is the person's previous row by (start, id). A person has at most one
    candidate per class and start day, so one window per person stays small.
    """
    chosen_ids = final_ids.select(F.col("visit_occurrence_id_new").alias("__vid")).filter(
        F.col("__vid").isNotNull())
    chosen = visits.join(chosen_ids, F.col("visit_occurrence_id") == F.col("__vid"), "left_semi")
    people = person_table.select("person_source_value", "person_id")
    owner, same = of_same_patient(context, "patient")
    ctx = context.filter(F.col("provider_id").isNotNull()).select(
        F.col("encounter_id").alias("__eid"), owner.alias("__owner"), "encounter_copies", "provider_id")
    rows = (chosen.join(people, F.col("patient") == F.col("person_source_value"))
            .join(ctx, (F.col("encounter_id") == F.col("__eid")) & same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("encounter_copies")))))
    in_order = Window.partitionBy("person_id").orderBy("visit_start_date", "visit_occurrence_id")
    rows = rows.withColumn("preceding_visit_occurrence_id", F.lag("visit_occurrence_id").over(in_order))
    return rows.select(
        "visit_occurrence_id", "person_id",
        visit_concept("encounterclass", as_written).cast("int").alias("visit_concept_id"),
        "visit_start_date", at_midnight("visit_start_date").alias("visit_start_datetime"),
        "visit_end_date", at_midnight("visit_end_date").alias("visit_end_datetime"),
        F.lit(VISIT_TYPE_CONCEPT).alias("visit_type_concept_id"),
        "provider_id",
        typed_null("int").alias("care_site_id"),
        F.col("encounter_id").alias("visit_source_value"),
        F.lit(0).alias("visit_source_concept_id"),
        F.lit(0).alias("admitted_from_concept_id"),
        typed_null("string").alias("admitted_from_source_value"),
        F.lit(0).alias("discharged_to_concept_id"),
        typed_null("string").alias("discharged_to_source_value"),
        "preceding_visit_occurrence_id",
    )


def visit_detail(visit_occurrence_table: DataFrame) -> DataFrame:
    """One detail row per visit row, ids shifted by one million."""
    v = visit_occurrence_table
    return v.select(
        (F.col("visit_occurrence_id") + VISIT_DETAIL_ID_OFFSET).alias("visit_detail_id"),
        "person_id",
        F.col("visit_concept_id").alias("visit_detail_concept_id"),
        F.col("visit_start_date").alias("visit_detail_start_date"),
        F.col("visit_start_datetime").alias("visit_detail_start_datetime"),
        F.col("visit_end_date").alias("visit_detail_end_date"),
        F.col("visit_end_datetime").alias("visit_detail_end_datetime"),
        F.lit(VISIT_TYPE_CONCEPT).alias("visit_detail_type_concept_id"),
        "provider_id",
        typed_null("int").alias("care_site_id"),
        F.col("visit_source_value").alias("visit_detail_source_value"),
        F.lit(0).alias("visit_detail_source_concept_id"),
        F.lit(0).alias("admitted_from_concept_id"),
        typed_null("string").alias("admitted_from_source_value"),
        typed_null("string").alias("discharged_to_source_value"),
        F.lit(0).alias("discharged_to_concept_id"),
        (F.col("preceding_visit_occurrence_id") + VISIT_DETAIL_ID_OFFSET).alias("preceding_visit_detail_id"),
        typed_null("bigint").alias("parent_visit_detail_id"),
        "visit_occurrence_id",
    )
