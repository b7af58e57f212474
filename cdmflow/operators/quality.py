"""Data-quality checks on CDM tables and on the raw records.

Each check is one aggregation per table (all rules of a table are counted
in a single pass) or one join per referenced id kind; results are small
reports with a row per rule, passes included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.plans.schemas import DATE_PAIRS, columns_of


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)



def constraint_rules(table: str) -> list[tuple[str, str, F.Column]]:
    """(rule, column, violation count expression) for a conformed table."""
    columns = columns_of(table)
    rules = []
    for c in columns:
        if not c.nullable:
            rules.append(("not_null", c.name, F.count(F.when(F.col(c.name).isNull(), 1))))
    key = "person_id" if table == "death" else next(
        (c.name for c in columns if c.name.endswith("_id")), None)
    if key is not None:
        rules.append(("unique", key, F.count(F.lit(1)) - F.count_distinct(F.col(key))))
    for c in columns:
        if c.data_type == "string" and c.max_length:
            rules.append(("max_length", c.name, F.count(F.when(F.length(F.col(c.name)) > c.max_length, 1))))
    for start, end in DATE_PAIRS.get(table, []):
        rules.append(("start_before_end", start, F.count(F.when(F.col(end) < F.col(start), 1))))
    return rules


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule, column) over conformed CDM tables.

    The unique rule counts rows minus distinct non-NULL values of the table's
    first id column (person_id for death). Each table is scanned once by one
    aggregation; the per-table results are unioned lazily, so all tables are
    checked in a single job with their stages running side by side.
    """
    parts = []
    for table, df in tables.items():
        rules = constraint_rules(table)
        counts = df.agg(*[expr.cast("bigint").alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
        pairs = ", ".join(f"'{rule}', '{column}', r{i}" for i, (rule, column, _) in enumerate(rules))
        parts.append(counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(rules)}, {pairs}) AS (rule, column_name, violations)"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "rule", "column_name",
                      F.coalesce(F.col("violations"), F.lit(0).cast("bigint")).alias("violations"),
                      (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"))


LINK_TABLES = ["condition_occurrence", "drug_exposure", "procedure_occurrence", "device_exposure",
               "measurement", "observation", "visit_occurrence", "visit_detail", "condition_era",
               "drug_era", "death", "observation_period"]
REFERENCED = {"person_id": ("person", "person_id"),
              "visit_occurrence_id": ("visit_occurrence", "visit_occurrence_id"),
              "visit_detail_id": ("visit_detail", "visit_detail_id"),
              "provider_id": ("provider", "provider_id")}


def link_columns(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column, referenced table, referenced id column) for a table's references."""
    found = []
    for c in df.columns:
        if c in REFERENCED:
            found.append((c, *REFERENCED[c]))
        elif c.endswith("_concept_id"):
            found.append((c, "concept", "concept_id"))
    return found


def validate_links(tables: dict[str, DataFrame], concept: DataFrame) -> DataFrame:
    """Orphan references per (table, column): values absent from the referenced ids.

    References are reduced to (column, value, rows) per referenced kind, then
    checked with one anti-join per kind, so each id table is read once.
    """
    spark = concept.sparkSession
    targets = {"concept": concept.select(F.col("concept_id").alias("__ref"))}
    for name, id_col in {v for v in REFERENCED.values()}:
        if name in tables:
            targets[name] = tables[name].select(F.col(id_col).alias("__ref"))
    refs: dict[str, DataFrame] = {}
    checked = []
    for table in LINK_TABLES:
        if table not in tables:
            continue
        df = tables[table]
        for column, ref_table, _ in link_columns(df):
            checked.append((table, column, ref_table))
            part = df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.col(column).cast("bigint").alias("__value"))
            refs[ref_table] = part if ref_table not in refs else refs[ref_table].unionByName(part)
    results = []
    for ref_table, part in refs.items():
        per_value = part.filter(F.col("__value").isNotNull()).groupBy(
            "table_name", "column_name", "__value").agg(F.count(F.lit(1)).alias("__rows"))
        if ref_table == "concept":
            orphan_expr = (F.col("__value") != 0) & F.col("__ref").isNull()
        else:
            orphan_expr = F.col("__ref").isNull()
        ids = targets[ref_table].distinct() if ref_table in targets else None
        if ids is None:
            joined = per_value.withColumn("__ref", F.lit(None).cast("bigint"))
        else:
            joined = per_value.join(ids, F.col("__value") == F.col("__ref"), "left")
        results.append(joined.groupBy("table_name", "column_name").agg(
            F.sum("__rows").cast("bigint").alias("checked_rows"),
            F.sum(F.when(orphan_expr, F.col("__rows")).otherwise(0)).cast("bigint").alias("orphan_rows")))
    listing = _report(spark, checked, "table_name string, column_name string, referenced_table string")
    counted = results[0]
    for part in results[1:]:
        counted = counted.unionByName(part)
    zero = F.lit(0).cast("bigint")
    return (listing.join(counted, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "referenced_table",
                    F.coalesce("checked_rows", zero).alias("checked_rows"),
                    F.coalesce("orphan_rows", zero).alias("orphan_rows")))


EVENT_TABLES = {  # raw table -> its event date column
    "conditions": "start", "medications": "start", "immunizations": "date",
    "procedures": "start", "observations": "date",
}
INTERVAL_TABLES = ["encounters", "conditions", "medications", "procedures"]
RECORD_TABLES = ["patients", "providers", "encounters", "conditions", "medications",
                 "immunizations", "procedures", "observations"]


def validate_source_records(records: dict[str, DataFrame], concept: DataFrame) -> DataFrame:
    """Counts of data problems in the raw records, one row per (table, rule)."""
    spark = concept.sparkSession
    patients = records["patients"].select(F.col("id").alias("__pid"), "birthdate", "deathdate")
    encounter_ids = records["encounters"].select(F.col("id").alias("__eid")).distinct()
    provider_ids = records["providers"].select(F.col("id").alias("__prid")).distinct()
    codes = concept.select(F.col("concept_code").alias("__code")).distinct()
    parts = []

    def add(table: str, rule: str, df: DataFrame) -> None:
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                               F.col("violations").cast("bigint")))

    for table in RECORD_TABLES:
        df = records[table]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        add(table, "duplicate_rows", copies.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("violations")))
    for table in INTERVAL_TABLES:
        df = records[table]
        add(table, "stop_before_start", df.agg(F.count(F.when(F.col("stop") < F.col("start"), 1)).alias("violations")))
    for table in ["encounters", *EVENT_TABLES]:
        df = records[table]
        add(table, "orphan_patient", df.join(patients, F.col("patient") == F.col("__pid"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))
    for table in EVENT_TABLES:
        df = records[table]
        add(table, "orphan_encounter",
            df.filter(F.col("encounter").isNotNull())
            .join(encounter_ids, F.col("encounter") == F.col("__eid"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))
    add("encounters", "orphan_provider",
        records["encounters"].filter(F.col("provider").isNotNull())
        .join(provider_ids, F.col("provider") == F.col("__prid"), "left_anti")
        .agg(F.count(F.lit(1)).alias("violations")))
    for table, date_col in {"encounters": "start", **EVENT_TABLES}.items():
        dated = records[table].select("patient", F.to_date(F.col(date_col)).alias("__day")).join(
            patients, F.col("patient") == F.col("__pid"))
        add(table, "before_birth", dated.agg(F.count(F.when(F.col("__day") < F.col("birthdate"), 1)).alias("violations")))
        add(table, "after_death", dated.agg(F.count(F.when(F.col("deathdate").isNotNull()
                                                          & (F.col("__day") > F.col("deathdate")), 1)).alias("violations")))
    for table in EVENT_TABLES:
        add(table, "unknown_code", records[table].join(codes, F.col("code") == F.col("__code"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def data_quality_warnings(person: DataFrame, observation_period: DataFrame, visit_occurrence: DataFrame,
                          death: DataFrame, measurement: DataFrame, constraints: DataFrame,
                          links: DataFrame, days_after_death: int = 0) -> DataFrame:
    """Warnings over the built CDM and its checks: one row per failed rule.

    Rules: persons without a standard gender; persons born in the future or
    more than 130 years before their observation starts; visits ending
    before they start; deaths before birth; visits starting more than
    ``days_after_death`` days after death; measurement values below zero; and
    every failed constraint or link check.
    """
    spark = person.sparkSession
    born = person.select("person_id", "year_of_birth")
    parts = [
        (1, "person without a standard gender concept",
         person.filter(F.col("gender_concept_id").isNull()).select("person_id")),
        (2, "person born after their observation period starts",
         observation_period.join(born, "person_id")
         .filter(F.year("observation_period_start_date") < F.col("year_of_birth")).select("person_id")),
        (3, "person observed more than 130 years after birth",
         observation_period.join(born, "person_id")
         .filter(F.year("observation_period_end_date") - F.col("year_of_birth") > 130).select("person_id")),
        (4, "visit ending before it starts",
         visit_occurrence.filter(F.col("visit_end_date") < F.col("visit_start_date")).select("person_id")),
        (5, "death recorded before birth",
         death.join(born, "person_id").filter(F.year("death_date") < F.col("year_of_birth")).select("person_id")),
        (6, f"visit starting more than {days_after_death} days after death",
         visit_occurrence.join(death.groupBy("person_id").agg(F.min("death_date").alias("__died")), "person_id")
         .filter(F.datediff("visit_start_date", "__died") > days_after_death).select("person_id")),
        (7, "measurement value below zero",
         measurement.filter(F.col("value_as_number") < 0).select("person_id")),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(rule_id).alias("rule_id"), F.lit(text).alias("warning"), "record_count") for rule_id, text, df in parts]
    failed_constraints = constraints.filter(~F.col("passed")).select(
        F.lit(100).alias("rule_id"),
        F.concat_ws(" ", F.lit("constraint"), "rule", F.lit("failed on"), F.concat_ws(".", "table_name", "column_name"))
        .alias("warning"), F.col("violations").alias("record_count"))
    orphans = links.filter(F.col("orphan_rows") > 0).select(
        F.lit(200).alias("rule_id"),
        F.concat_ws(" ", F.concat_ws(".", "table_name", "column_name"), F.lit("refers to missing"),
                    "referenced_table").alias("warning"),
        F.col("orphan_rows").alias("record_count"))
    out = counted[0]
    for part in counted[1:] + [failed_constraints, orphans]:
        out = out.unionByName(part)
    return out.filter(F.col("record_count") > 0).select(
        "rule_id", "warning", F.col("record_count").cast("bigint").alias("record_count"))

