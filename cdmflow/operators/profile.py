"""Profiles of a built CDM: counts by strata and exact value distributions.

Results use the layout of the standard profile tables: an analysis id, up
to two strata as decimal text, and the measure(s).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = {"p10_value": 0.10, "p25_value": 0.25, "median_value": 0.50, "p75_value": 0.75, "p90_value": 0.90}


def _stratum(c) -> F.Column:
    return F.col(c).cast("bigint").cast("string") if c else F.lit(None).cast("string")


def _counts(analysis_id: int, df: DataFrame, s1: str | None, s2=None, distinct_persons: bool = True) -> DataFrame:
    keys = [x for x in (s1, s2) if x is not None]
    s2_expr = s2 if isinstance(s2, F.Column) else (_stratum(s2) if s2 else F.lit(None).cast("string"))
    rows = df.select(_stratum(s1).alias("stratum_1"), s2_expr.alias("stratum_2"), "person_id") if keys else \
        df.select(F.lit(None).cast("string").alias("stratum_1"), F.lit(None).cast("string").alias("stratum_2"),
                  "person_id")
    measure = F.countDistinct("person_id") if distinct_persons else F.count(F.lit(1))
    return rows.groupBy("stratum_1", "stratum_2").agg(measure.cast("bigint").alias("count_value")).select(
        F.lit(analysis_id).alias("analysis_id"), "stratum_1", "stratum_2", "count_value")


def profile_counts(person: DataFrame, visit_occurrence: DataFrame, condition_occurrence: DataFrame,
                   drug_exposure: DataFrame, measurement: DataFrame) -> DataFrame:
    """Counts by strata: persons (1-5), persons per visit, condition, drug and
    measurement concept (200, 400, 700, 1800), condition rows per concept and
    month (401)."""
    month = F.date_format("condition_start_date", "yyyyMM")
    parts = [
        _counts(1, person, None),
        _counts(2, person, "gender_concept_id"),
        _counts(3, person, "year_of_birth"),
        _counts(4, person, "race_concept_id"),
        _counts(5, person, "ethnicity_concept_id"),
        _counts(200, visit_occurrence, "visit_concept_id"),
        _counts(400, condition_occurrence, "condition_concept_id"),
        _counts(401, condition_occurrence, "condition_concept_id", month, distinct_persons=False),
        _counts(700, drug_exposure, "drug_concept_id"),
        _counts(1800, measurement, "measurement_concept_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("count_value") > 0)


def exact_distribution(values: DataFrame, strata: list[str], value: str) -> DataFrame:
    """Count, min, max, mean, sample deviation and exact percentiles per stratum.

    pX is the smallest value with at least X% of the values at or below it.
    Equal values are counted first. Bands of similar values are then added up
    in order, which tells the band that each percentile lies in, and only
    the different values of those bands are ranked.
    """
    rows = values.select(*strata, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    stats = rows.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("count_value"), F.min("__v").alias("min_value"), F.max("__v").alias("max_value"),
        F.avg("__v").alias("avg_value"), F.stddev_samp("__v").alias("stdev_value"))
    # A band is about 1.5% wide; larger values never lie in a lower one.
    band = F.rint(64 * F.signum("__v") * F.log1p(F.abs("__v")))
    counted = rows.groupBy(*strata, "__v").agg(F.count(F.lit(1)).alias("__n")).withColumn("__band", band)
    bands = counted.groupBy(*strata, "__band").agg(F.sum("__n").alias("__in_band"))
    stratum = Window.partitionBy(*strata)
    bands = bands.withColumn("__total", F.sum("__in_band").over(stratum)).withColumn(
        "__below", F.sum("__in_band").over(stratum.orderBy("__band")) - F.col("__in_band"))

    def holds(q: float, below: F.Column, n: F.Column) -> F.Column:
        rank = F.ceil(F.col("__total") * q)
        return (below < rank) & (rank <= below + n)

    wanted = reduce(or_, [holds(q, F.col("__below"), F.col("__in_band")) for q in PERCENTILES.values()])
    near = _join_strata(counted, bands.filter(wanted), [*strata, "__band"])
    in_band = Window.partitionBy(*strata, "__band").orderBy("__v")
    ranked = near.withColumn("__below", F.col("__below") + F.sum("__n").over(in_band) - F.col("__n"))
    pct = ranked.groupBy(*strata).agg(*[
        F.max(F.when(holds(q, F.col("__below"), F.col("__n")), F.col("__v"))).alias(name) for name, q in PERCENTILES.items()])
    return _join_strata(stats, pct, strata).select(
        *strata, "count_value", "min_value", "max_value", "avg_value", "stdev_value", "median_value",
        "p10_value", "p25_value", "p75_value", "p90_value")


def _join_strata(left: DataFrame, right: DataFrame, strata: list[str]) -> DataFrame:
    """Inner join on the strata columns, NULL strata matching each other."""
    renamed = right.select(*[F.col(s).alias(f"__key_{s}") for s in strata],
                           *[c for c in right.columns if c not in strata])
    cond = None
    for s in strata:
        c = F.col(s).eqNullSafe(F.col(f"__key_{s}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"__key_{s}" for s in strata])


def profile_distribution(person: DataFrame, observation_period: DataFrame, measurement: DataFrame) -> DataFrame:
    """Value distributions: measurement values per concept and unit (1815) and
    age at first observation (103)."""
    meas = exact_distribution(measurement, ["measurement_concept_id", "unit_concept_id"], "value_as_number")
    meas = meas.select(F.lit(1815).alias("analysis_id"), _stratum("measurement_concept_id").alias("stratum_1"),
                       _stratum("unit_concept_id").alias("stratum_2"), *meas.columns[2:])
    first = observation_period.groupBy("person_id").agg(F.min("observation_period_start_date").alias("__first"))
    ages = first.join(person.select("person_id", "year_of_birth"), "person_id").select(
        F.lit(0).alias("__all"), (F.year("__first") - F.col("year_of_birth")).alias("__age"))
    age = exact_distribution(ages, ["__all"], "__age")
    age = age.select(F.lit(103).alias("analysis_id"), F.lit(None).cast("string").alias("stratum_1"),
                     F.lit(None).cast("string").alias("stratum_2"), *age.columns[1:])
    return meas.unionByName(age)
