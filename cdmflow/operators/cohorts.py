"""Questions about groups of persons: incidence, treatment steps and how two cohorts differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def _by_age_group(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Each span cut where its person enters another ten-year age group, with the ``days`` of each part.

    A person's age on a day is the day's year minus ``year_of_birth``.
    """
    decade = lambda day: F.floor((F.year(day) - F.col("year_of_birth")) / 10).cast("int")
    parts = spans.withColumn("__decade", F.explode(F.sequence(decade(start), decade(end))))
    first = F.col("year_of_birth") + 10 * F.col("__decade")
    begins, ends = F.make_date(first, F.lit(1), F.lit(1)), F.make_date(first + 9, F.lit(12), F.lit(31))
    days = F.datediff(F.least(F.col(end), ends), F.greatest(F.col(start), begins)) + 1
    return parts.select(*spans.columns, (10 * F.col("__decade")).alias("age_group"), days.cast("long").alias("days"))


def condition_incidence(person: DataFrame, observation_period: DataFrame, condition_occurrence: DataFrame) -> DataFrame:
    """New cases, days at risk and rate per thousand person-years, by condition concept and ten-year age group.

    A person is at risk of a condition on the observed days up to and including
    its onset, the first diagnosis. Most persons never get most conditions, so
    their days aren't listed for each: all observed days are added up once per
    age group, and the days after each onset are taken off again.
    """
    observed = (observation_period.filter(F.col("observation_period_end_date") >= F.col("observation_period_start_date"))
                .select("person_id", F.col("observation_period_start_date").alias("begins"),
                        F.col("observation_period_end_date").alias("ends"))
                .join(person.select("person_id", "year_of_birth"), "person_id"))
    everyone = _by_age_group(observed, "begins", "ends").groupBy("age_group").agg(F.sum("days").alias("all_days"))
    onsets = (condition_occurrence.filter((F.col("condition_concept_id") != 0) & F.col("condition_start_date").isNotNull())
              .groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("onset")).join(observed, "person_id"))
    cases = (onsets.filter(F.col("onset").between(F.col("begins"), F.col("ends")))
             .groupBy("condition_concept_id", (F.floor((F.year("onset") - F.col("year_of_birth")) / 10) * 10).cast("int").alias("age_group"))
             .agg(F.count_distinct("person_id").alias("new_cases")))
    after = onsets.withColumn("from", F.greatest(F.date_add("onset", 1), F.col("begins"))).filter(F.col("from") <= F.col("ends"))
    after = (_by_age_group(after, "from", "ends").groupBy("condition_concept_id", "age_group").agg(F.sum("days").alias("past_days")))
    days = F.col("all_days") - F.coalesce("past_days", F.lit(0))
    return (cases.join(after, ["condition_concept_id", "age_group"], "left").join(everyone, "age_group")
            .select("condition_concept_id", "age_group", "new_cases", days.alias("person_days"),
                    (1000 * DAYS_PER_YEAR * F.col("new_cases") / days).alias("rate_per_1000_years")))


def treatment_pathways(cohort: DataFrame, drug_era: DataFrame) -> DataFrame:
    """How many persons of a cohort go from one step of treatment to the next.

    A step is the ingredients first taken on one day while in the cohort, as
    their ids joined by '+'. ``to_drugs`` is NULL after a person's last step;
    persons without any are counted in one row with step 0.
    """
    members = cohort.select("subject_id", "cohort_start_date", "cohort_end_date")
    taken = (drug_era.select("person_id", "drug_concept_id", "drug_era_start_date")
             .join(members, (F.col("person_id") == F.col("subject_id"))
                   & F.col("drug_era_start_date").between(F.col("cohort_start_date"), F.col("cohort_end_date")))
             .groupBy("subject_id", "drug_concept_id").agg(F.min("drug_era_start_date").alias("day")))
    steps = taken.groupBy("subject_id", "day").agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("drug_concept_id")), lambda c: c.cast("string")), "+").alias("from_drugs"))
    in_order = Window.partitionBy("subject_id").orderBy("day")
    moves = steps.select("subject_id", F.row_number().over(in_order).alias("step_number"), "from_drugs",
                         F.lead("from_drugs").over(in_order).alias("to_drugs"))
    counts = moves.groupBy("step_number", "from_drugs", "to_drugs").agg(F.count("*").alias("persons"))
    without = members.select("subject_id").distinct().join(taken.select("subject_id"), "subject_id", "left_anti")
    none = without.agg(F.count("*").alias("persons")).filter("persons > 0").select(
        F.lit(0).alias("step_number"), F.lit(None).cast("string").alias("from_drugs"), F.lit(None).cast("string").alias("to_drugs"), "persons")
    return counts.unionByName(none)


def cohort_characterization(target: DataFrame, comparator: DataFrame, person: DataFrame, condition_occurrence: DataFrame,
                            drug_era: DataFrame, days_before: int = 365) -> DataFrame:
    """How two cohorts differ at entry: age, gender, and conditions and drugs in the ``days_before`` entry.

    One row per value that someone of either cohort has, with the persons who
    have it and the standardised difference of their shares (NULL if nobody or
    everybody of both has it, or a cohort is empty). Persons in both count in both.
    """
    members = reduce(DataFrame.unionByName, [
        c.select(F.lit(name).alias("cohort"), F.col("subject_id").alias("person_id"), F.col("cohort_start_date").alias("entry")).distinct()
        for name, c in (("target", target), ("comparator", comparator))])
    people = members.join(person.select("person_id", "year_of_birth", "gender_concept_id"), "person_id")
    value = lambda c: F.col(c).cast("long").alias("value_id")
    age = people.select("cohort", "person_id", F.lit("age_group").alias("covariate"),
                        (F.floor((F.year("entry") - F.col("year_of_birth")) / 10) * 10).cast("long").alias("value_id"))
    gender = people.filter("gender_concept_id <> 0").select("cohort", "person_id", F.lit("gender").alias("covariate"), value("gender_concept_id"))
    parts = [age, gender]
    for name, table, concept, start in (("condition", condition_occurrence, "condition_concept_id", "condition_start_date"),
                                        ("drug", drug_era, "drug_concept_id", "drug_era_start_date")):
        events = table.filter(F.col(concept) != 0).select("person_id", concept, start).join(members, "person_id")
        parts.append(events.filter(F.datediff("entry", start).between(1, days_before))
                     .select("cohort", "person_id", F.lit(name).alias("covariate"), value(concept)))
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("value_id").isNotNull()).distinct()
    sizes = {r["cohort"]: r["n"] for r in members.groupBy("cohort").agg(F.count_distinct("person_id").alias("n")).collect()}
    counts = rows.groupBy("covariate", "value_id").agg(*[
        F.count_if(F.col("cohort") == name).alias(f"{name}_persons") for name in ("target", "comparator")])
    p, q = (F.col(f"{name}_persons") / F.lit(float(sizes.get(name, 0)) or None).cast("double") for name in ("target", "comparator"))
    spread = F.sqrt((p * (1 - p) + q * (1 - q)) / 2)
    return counts.withColumn("std_difference", F.when(spread > 0, (p - q) / spread))


def cohort_survival(cohort: DataFrame, person: DataFrame, death: DataFrame) -> DataFrame:
    """How a cohort's survival falls with the days since entry, by gender (Kaplan-Meier).

    A person is followed from entry to death, or to the end of their time in
    the cohort if they are alive then. One row per gender and day with deaths:
    the persons still followed on that day, the deaths, and the share of
    persons who live longer. Persons who died before entry are left out.
    """
    died = death.groupBy("person_id").agg(F.min("death_date").alias("died"))
    members = (cohort.select(F.col("subject_id").alias("person_id"), "cohort_start_date", "cohort_end_date").distinct()
               .join(person.select("person_id", "gender_concept_id"), "person_id").join(died, "person_id", "left")
               .filter(F.col("died").isNull() | (F.col("died") >= F.col("cohort_start_date"))))
    dead = F.coalesce(F.col("died") <= F.col("cohort_end_date"), F.lit(False))
    last = F.when(dead, F.col("died")).otherwise(F.col("cohort_end_date"))
    # From here on there is one row per gender and day, however many persons there are.
    days = (members.groupBy("gender_concept_id", F.datediff(last, "cohort_start_date").alias("day"))
            .agg(F.count("*").alias("leaving"), F.count_if(dead).alias("deaths")))
    onwards = Window.partitionBy("gender_concept_id").orderBy(F.desc("day"))
    risk = days.withColumn("at_risk", F.sum("leaving").over(onwards)).filter("deaths > 0")
    so_far = Window.partitionBy("gender_concept_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select("gender_concept_id", "day", "at_risk", "deaths",
                       F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival"))


def drug_safety_signals(drug_era: DataFrame, condition_occurrence: DataFrame, days: int = 30) -> DataFrame:
    """Conditions first diagnosed within ``days`` after a person starts a drug, against what other drugs lead one to expect.

    A first start of an ingredient is at risk of a condition unless the person
    had it by then. Most starts are at risk of most conditions, so they aren't
    listed: from all starts of the ingredient, those with an earlier diagnosis are
    taken off. ``expected_cases`` are the cases there would be if every
    ingredient had the condition's overall rate. Concept 0 is left out.
    """
    starts = (drug_era.filter((F.col("drug_concept_id") != 0) & F.col("drug_era_start_date").isNotNull())
              .groupBy("person_id", "drug_concept_id").agg(F.min("drug_era_start_date").alias("start")))
    onsets = (condition_occurrence.filter((F.col("condition_concept_id") != 0) & F.col("condition_start_date").isNotNull())
              .groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("onset")))
    pairs = (starts.join(onsets, "person_id").filter(F.col("onset") <= F.date_add("start", days))
             .groupBy("drug_concept_id", "condition_concept_id")
             .agg(F.count_if(F.col("onset") <= F.col("start")).alias("had_it"), F.count_if(F.col("onset") > F.col("start")).alias("cases")))
    by_drug = starts.groupBy("drug_concept_id").agg(F.count("*").alias("starts"))
    everything = by_drug.agg(F.sum("starts")).first()[0] or 0
    by_condition = pairs.groupBy("condition_concept_id").agg(
        F.sum("cases").alias("all_cases"), (F.lit(everything) - F.sum("had_it")).alias("all_at_risk"))
    at_risk = F.col("starts") - F.col("had_it")
    expected = at_risk * F.col("all_cases") / F.col("all_at_risk")
    return (pairs.filter("cases > 0").join(by_drug, "drug_concept_id").join(by_condition, "condition_concept_id")
            .select("drug_concept_id", "condition_concept_id", at_risk.alias("starts_at_risk"), "cases",
                    expected.alias("expected_cases"), (F.col("cases") / expected).alias("ratio")))
