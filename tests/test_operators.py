"""Operators on small hand-built inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from cdmflow.functions.columns import DECIMAL_TEXT_PATTERN, parse_decimal_text
from cdmflow.operators import eras, ids, intervals, visits, vocabulary
from cdmflow.operators.scans import running_extreme
from cdmflow.plans.incremental import _batch_table
from cdmflow.sources.stores import JdbcStore, TableMissing

D = dt.date


def _d(month: int, day: int) -> dt.date:
    return D(2020, month, day)


def test_dense_ids_are_one_to_n_in_order(spark):
    rows = [(k, f"k{k % 37:03d}") for k in range(1000)]
    df = spark.createDataFrame(rows, "v long, key string").repartition(7)
    numbered = ids.dense_ids(df, "rid", [F.col("key"), F.col("v")], partitions=5).collect()
    got = sorted((r["rid"], r["key"], r["v"]) for r in numbered)
    assert [g[0] for g in got] == list(range(1, 1001))
    assert [(g[1], g[2]) for g in got] == sorted((r[1], r[0]) for r in rows)


def test_dense_ids_without_order(spark):
    df = spark.range(0, 537).repartition(9)
    out = ids.dense_ids(df, "rid").collect()
    assert sorted(r["rid"] for r in out) == list(range(1, 538))
    assert sorted(r["id"] for r in out) == list(range(537))


def brute_force_spans(intervals_by_key, gap):
    out = []
    for key, items in intervals_by_key.items():
        items = sorted(items)
        cur_start, cur_end, n = None, None, 0
        for s, e in items:
            if cur_end is not None and (s - cur_end).days <= gap:
                cur_end, n = max(cur_end, e), n + 1
            else:
                if cur_end is not None:
                    out.append((key, cur_start, cur_end, n))
                cur_start, cur_end, n = s, e, 1
        out.append((key, cur_start, cur_end, n))
    return sorted(out)


def test_merge_intervals_matches_brute_force_and_is_idempotent(spark):
    rnd = random.Random(7)
    rows, by_key = [], {}
    for _ in range(400):
        key = f"p{rnd.randint(0, 9)}"
        s = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        e = s + dt.timedelta(days=rnd.randint(0, 40))
        rows.append((key, s, e))
        by_key.setdefault(key, []).append((s, e))
    # Odd rows: a NULL end, an inverted interval and an exact repeat are handled as documented.
    rows += [("p1", D(2020, 3, 1), None), ("p2", D(2020, 5, 10), D(2020, 5, 1)), rows[0]]
    by_key[rows[0][0]].append((rows[0][1], rows[0][2]))
    df = spark.createDataFrame(rows, "k string, s date, e date")
    merged = intervals.merge_intervals(df, ["k"], "s", "e", 30)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == brute_force_spans(by_key, 30)
    again = intervals.merge_intervals(merged.select("k", F.col("span_start").alias("s"), F.col("span_end").alias("e")),
                                      ["k"], "s", "e", 30)
    assert sorted((r[0], r[1], r[2]) for r in again.collect()) == [(g[0], g[1], g[2]) for g in got]


def test_condition_era_golden_case(spark):
    occ = spark.createDataFrame(
        [(1, 10, _d(1, 1), _d(1, 10)), (1, 10, _d(1, 2), _d(1, 3)), (1, 10, _d(2, 9), None),
         (1, 10, _d(3, 12), _d(3, 15))],
        "person_id long, condition_concept_id long, condition_start_date date, condition_end_date date")
    got = sorted(tuple(r)[1:] for r in eras.condition_era(occ).collect())
    # 02-09 + 1 day ends at 02-10; 03-12 is 31 days later, so a new era.
    assert got == [(1, 10, _d(1, 1), _d(2, 10), 3), (1, 10, _d(3, 12), _d(3, 15), 1)]


def test_condition_era_gap_of_exactly_thirty_days_merges(spark):
    occ = spark.createDataFrame(
        [(1, 10, _d(1, 1), _d(1, 1)), (1, 10, _d(1, 31), _d(1, 31)), (2, 10, _d(1, 1), _d(1, 1)),
         (2, 10, _d(2, 1), _d(2, 1))],
        "person_id long, condition_concept_id long, condition_start_date date, condition_end_date date")
    got = sorted((r["person_id"], r["condition_occurrence_count"]) for r in eras.condition_era(occ).collect())
    assert got == [(1, 2), (2, 1), (2, 1)]


def test_drug_era_golden_case(spark):
    exposures = spark.createDataFrame(
        [(1, 5, _d(1, 1), _d(1, 11), 10), (1, 5, _d(1, 6), _d(1, 16), 10), (1, 5, _d(2, 1), _d(2, 6), 5),
         (1, 5, _d(2, 20), _d(2, 20), 0), (1, 5, _d(3, 1), _d(3, 1), 0)],
        "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date, "
        "days_supply int")
    ancestor = spark.createDataFrame([(9, 5)], "ancestor_concept_id long, descendant_concept_id long")
    concept = spark.createDataFrame([(9, "RxNorm", "Ingredient")], "concept_id long, vocabulary_id string, "
                                                                   "concept_class_id string")
    # A prescription without a stop has its end set to its start by drug_exposure.
    subs = eras.drug_sub_exposures(eras.ingredient_exposures(exposures, ancestor, concept))
    era = eras.drug_era(subs).collect()
    assert [(r["drug_era_start_date"], r["drug_era_end_date"], r["drug_exposure_count"], r["gap_days"])
            for r in era] == [(_d(1, 1), _d(3, 1), 5, 40)]


def test_missing_end_falls_back_to_supply_then_one_day(spark):
    exposures = spark.createDataFrame(
        [(1, 5, _d(1, 1), None, 10), (1, 5, _d(3, 1), None, 0)],
        "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date, "
        "days_supply int")
    ancestor = spark.createDataFrame([(9, 5)], "ancestor_concept_id long, descendant_concept_id long")
    concept = spark.createDataFrame([(9, "RxNorm", "Ingredient")], "concept_id long, vocabulary_id string, "
                                                                   "concept_class_id string")
    ends = sorted(r["end_date"] for r in eras.ingredient_exposures(exposures, ancestor, concept).collect())
    assert ends == [_d(1, 11), _d(3, 2)]


def test_negative_supply_and_unmapped_drugs_are_left_out(spark):
    exposures = spark.createDataFrame(
        [(1, 5, _d(1, 1), _d(1, 11), -10), (1, 0, _d(1, 1), _d(1, 11), 10)],
        "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date, "
        "days_supply int")
    ancestor = spark.createDataFrame([(9, 5), (9, 0)], "ancestor_concept_id long, descendant_concept_id long")
    concept = spark.createDataFrame([(9, "RxNorm", "Ingredient")], "concept_id long, vocabulary_id string, "
                                                                   "concept_class_id string")
    assert eras.ingredient_exposures(exposures, ancestor, concept).count() == 0


def _encounters(spark, rows):
    return spark.createDataFrame(
        [(i, "p1", c, dt.datetime.combine(s, dt.time(9)), dt.datetime.combine(e, dt.time(17)) if e else None, "r1")
         for i, c, s, e in rows],
        "id string, patient string, encounterclass string, start timestamp_ntz, stop timestamp_ntz, provider string")


def test_visit_golden_case(spark):
    enc = _encounters(spark, [
        ("e1", "inpatient", _d(1, 1), _d(1, 5)), ("e2", "inpatient", _d(1, 6), _d(1, 8)),
        ("e3", "inpatient", _d(1, 10), _d(1, 11)), ("e4", "emergency", _d(1, 1), _d(1, 1)),
        ("e5", "emergency", _d(1, 3), _d(1, 3)), ("e6", "wellness", _d(1, 1), _d(1, 1)),
        ("e7", "ambulatory", _d(2, 1), _d(2, 1)), ("e8", "ambulatory", _d(2, 1), _d(2, 2)),
        ("e9", "urgentcare", _d(3, 1), _d(3, 1))])
    candidates = visits.all_visits(enc)
    by_lead = {r["encounter_id"]: (r["visit_occurrence_id"], r["visit_end_date"]) for r in candidates.collect()}
    assert by_lead == {"e4": (1, _d(1, 1)), "e1": (2, _d(1, 8)), "e6": (3, _d(1, 1)), "e5": (4, _d(1, 3)),
                       "e2": (5, _d(1, 8)), "e3": (6, _d(1, 11)), "e7": (7, _d(2, 2)), "e9": (8, _d(3, 1))}
    final = {r["encounter_id"]: r["visit_occurrence_id_new"]
             for r in visits.final_visit_ids(visits.assign_visit_candidates(enc, candidates)).collect()}
    assert final == {"e1": 2, "e2": 2, "e3": 6, "e4": 1, "e5": 2, "e6": 2, "e7": 7, "e8": 7, "e9": 8}


def test_each_encounter_gets_at_most_one_visit(spark, tiny_dir):
    enc = spark.read.parquet(f"{tiny_dir}/encounters.parquet")
    final = visits.final_visit_ids(visits.assign_visit_candidates(enc, visits.all_visits(enc)))
    assert final.groupBy("encounter_id").count().filter("count > 1").count() == 0


def _concepts(spark):
    return spark.createDataFrame([
        (1, "c1", "Condition", "SNOMED", "Clinical Finding", None, "A", None),
        (2, "c2", "Condition", "SNOMED", "Clinical Finding", "S", "B", None),
        (3, "c3", "Condition", "SNOMED", "Clinical Finding", "S", "C", None),
        (4, "c4", "Condition", "SNOMED", "Clinical Finding", "S", "D", "D"),
        (5, "c5", "Observation", "SNOMED", "Clinical Finding", "S", "E", None),
    ], "concept_id long, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, "
       "standard_concept string, concept_code string, invalid_reason string").withColumn(
        "valid_start_date", F.lit(D(2000, 1, 1))).withColumn("valid_end_date", F.lit(D(2099, 12, 31)))


def test_code_mapping_rules(spark):
    concept = _concepts(spark)
    rel = spark.createDataFrame(
        [(1, 2, "Maps to", None), (1, 3, "MAPS TO", None), (2, 2, "Maps to", None), (3, 3, "maps to", "D"),
         (1, 4, "Maps to", None), (5, 5, "Maps to", None)],
        "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string")
    stcm = spark.createDataFrame([], "source_code string, source_concept_id long, source_vocabulary_id string, "
                                     "source_code_description string, target_concept_id long, "
                                     "target_vocabulary_id string, invalid_reason string")
    std = vocabulary.source_to_standard_map(concept, rel, stcm)
    pairs = sorted((r["source_code"], r["target_concept_id"]) for r in std.collect())
    # A maps to two valid targets (not to the invalid 4); C's only edge is invalid.
    assert pairs == [("A", 2), ("A", 3), ("B", 2), ("E", 5)]
    targets = vocabulary.standard_targets(std, "Condition", "SNOMED", "SNOMED")
    events = spark.createDataFrame([("A",), ("B",), ("C",), ("E",)], "code string")
    src = vocabulary.source_to_source_map(concept, stcm)
    mapped = vocabulary.map_codes(events, "code", targets, vocabulary.source_concepts(src, "SNOMED", "Condition"))
    assert sorted((r["code"], r["target_concept_id"]) for r in mapped.collect()) == [("A", 2), ("A", 3), ("B", 2)]


def test_parse_decimal_text(spark):
    # Made-up measurement value texts, including malformed ones.
    cases = {"7": 7.0, "-1.5": -1.5, "1e3": 1000.0, ".5": 0.5, "5.": 5.0, "+2E-2": 0.02,
             "POS": None, "98.6F": None, "NaN": None, "": None, " 7": None, "1,200": None, "<5": None,
             "Infinity": None, "٤٢": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", parse_decimal_text("v").alias("n")).collect()}
    assert got == cases


def test_spans_do_not_depend_on_partitions(spark):
    rnd = random.Random(11)
    rows, by_key = [], {}
    for _ in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 20)}"
        s = D(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 3000))
        rows.append((key, s, s + dt.timedelta(days=rnd.randint(0, 60))))
    rows.append((None, D(2020, 1, 1), D(2020, 1, 2)))
    for key, s, e in rows:
        by_key.setdefault(key, []).append((s, e))
    expected = sorted((k or "", s, e, n) for k in by_key for _, s, e, n in brute_force_spans({k: by_key[k]}, 30))
    df = spark.createDataFrame(rows, "k string, s date, e date")
    for partitions in (1, 16):
        merged = intervals.merge_intervals(df.repartition(partitions), ["k"], "s", "e", 30)
        assert sorted((r[0] or "", *r[1:]) for r in merged.collect()) == expected


def test_a_long_visit_has_few_periods_that_hold_each_day_once(spark):
    spans = [(D(1970, 1, 1), D(2019, 12, 31)), (D(2020, 1, 31), D(2020, 3, 1)), (D(2020, 2, 1), D(2020, 2, 29)),
             (D(2020, 2, 2), D(2020, 4, 29)), (D(2020, 5, 5), D(2020, 5, 5)), (D(2020, 12, 30), D(2021, 2, 28))]
    df = spark.createDataFrame(spans, "s date, e date")
    for row in df.select("s", "e", visits.covered_periods(F.col("s"), F.col("e")).alias("periods")).collect():
        days = []
        for first, month in row.periods:
            after = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1) if month else first + dt.timedelta(days=1)
            days += [first + dt.timedelta(days=i) for i in range((after - first).days)]
        assert sorted(days) == [row.s + dt.timedelta(days=i) for i in range((row.e - row.s).days + 1)]
        assert len(row.periods) <= 660


def test_percentiles_match_sorted_values(spark):
    from cdmflow.operators.profile import PERCENTILES, exact_distribution
    rnd = random.Random(2)
    rows = [(k, rnd.choice([rnd.gauss(0, 50), float(rnd.randint(-3, 3)), 7.5])) for k in (1, 2, None) for _ in range(501)]
    rows += [(3, 1.0), (4, None)]
    found = exact_distribution(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect()
    assert {r.k for r in found} == {1, 2, 3, None}
    for r in found:
        values = sorted(v for k, v in rows if k == r.k)
        for name, q in PERCENTILES.items():
            assert r[name] == values[-int(-len(values) * q // 1) - 1]


def test_previous_value_matches_lag(spark):
    from pyspark.sql import Window

    from cdmflow.operators import scans
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.7 else f"p{rnd.randint(0, 9)}", rnd.randint(0, 400), k) for k in range(2000)]
    rows += [rows[3], rows[4]]  # exact repeats
    df = spark.createDataFrame(rows, "person string, day int, vid long")
    expected = df.withColumn("prev", F.lag("vid").over(Window.partitionBy("person").orderBy("day", "vid")))
    got = scans.previous_value(df, ["person"], ["day"], "vid", "prev", scans.month_of_day(F.col("day")))
    for partitions in (1, 16):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert sorted(map(tuple, expected.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_visit_golden_case_as_written(spark):
    enc = _encounters(spark, [
        ("e1", "inpatient", _d(1, 1), _d(1, 5)), ("e2", "inpatient", _d(1, 6), _d(1, 8)),
        ("e3", "inpatient", _d(1, 10), _d(1, 11)), ("e4", "emergency", _d(1, 1), _d(1, 1)),
        ("e5", "emergency", _d(1, 3), _d(1, 3)), ("e6", "wellness", _d(1, 1), _d(1, 1)),
        ("e7", "ambulatory", _d(2, 1), _d(2, 1)), ("e8", "ambulatory", _d(2, 1), _d(2, 2)),
        ("e9", "urgentcare", _d(3, 1), _d(3, 1))])
    candidates = visits.all_visits(enc, as_written=True)
    assert "e9" not in {r["encounter_id"] for r in candidates.collect()}
    final = {r["encounter_id"]: r["visit_occurrence_id_new"] for r in visits.final_visit_ids(
        visits.assign_visit_candidates(enc, candidates, as_written=True)).collect()}
    assert "e9" not in final and final["e2"] == 2 and final["e5"] == 2


def test_drug_era_golden_case_as_written(spark):
    # Supplies as the original SQL computes them: start minus end.
    exposures = spark.createDataFrame(
        [(1, 5, _d(1, 1), _d(1, 11), -10), (1, 5, _d(1, 6), _d(1, 16), -10), (1, 5, _d(2, 1), _d(2, 6), -5),
         (1, 5, _d(2, 20), _d(2, 20), 0), (1, 5, _d(3, 1), _d(3, 1), 0)],
        "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date, "
        "days_supply int")
    ancestor = spark.createDataFrame([(9, 5)], "ancestor_concept_id long, descendant_concept_id long")
    concept = spark.createDataFrame([(9, "RxNorm", "Ingredient")], "concept_id long, vocabulary_id string, "
                                                                   "concept_class_id string")
    subs = eras.drug_sub_exposures(eras.ingredient_exposures(exposures, ancestor, concept), as_written=True)
    era = eras.drug_era(subs, as_written=True).collect()
    assert [(r["drug_era_start_date"], r["drug_era_end_date"], r["drug_exposure_count"], r["gap_days"])
            for r in era] == [(_d(2, 20), _d(3, 1), 2, -10)]


def test_unguarded_value_cast_fails_on_text(spark):
    df = spark.createDataFrame([("7",), ("POS",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_decimal_text("v", as_written=True)).collect()
    assert df.filter(F.col("v") == "7").select(parse_decimal_text("v", as_written=True)).first()[0] == 7.0


def test_cooccurrence_split_for_hot_persons_matches_plain_pairs(spark):
    from itertools import combinations

    from cdmflow.operators import analytics
    rnd = random.Random(4)
    rows = [(1, c) for c in range(300)] + [(p, rnd.randint(0, 40)) for p in range(2, 60) for _ in range(6)]
    rows += [(1, 5), (1, 0)]  # a repeat and an unmapped concept
    occ = spark.createDataFrame(rows, "person_id long, condition_concept_id long")
    expected = {}
    by_person = {}
    for p, c in rows:
        if c != 0:
            by_person.setdefault(p, set()).add(c)
    for concepts in by_person.values():
        for a, b in combinations(sorted(concepts), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    # Person 1 has 299 distinct concepts, so its pairs are dealt to three buckets.
    got = {(r.concept_a, r.concept_b): r.persons
           for r in analytics.condition_cooccurrence(occ, concepts_per_task=100).collect()}
    assert got == expected


def test_decimal_text_allows_no_line_break(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), (" 7",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(DECIMAL_TEXT_PATTERN)).collect()] == [True, False, False]


def test_running_values_after_a_row_scale_with_the_rows(spark):
    rows = spark.range(40_000).select(F.lit("k").alias("key"), F.col("id").alias("at"))
    out = running_extreme(rows, ["key"], [F.col("at")], F.col("at"), "next", F.floor(F.col("at") / 9000), kind="min", side="after")
    assert out.filter("next <> at + 1 or (next is null) <> (at = 39999)").count() == 0


def test_batches_with_similar_names_keep_apart():
    assert _batch_table("t", "2020-01") != _batch_table("t", "2020_01")


def test_jdbc_store_tells_missing_tables_and_schemas(spark):
    class Stubbed(JdbcStore):
        def _query(self, session, sql):
            names = [("person",)] if "tables" in sql or "'cdm'" in sql else []
            return session.createDataFrame(names, "table_name string")

    store = Stubbed("jdbc:none")
    assert store.has_schema(spark, "cdm") and not store.has_schema(spark, "other")
    with pytest.raises(TableMissing):
        store.read(spark, "devices", "cdm")


def test_events_are_not_shuffled_by_code(spark):
    codes = spark.range(2000).selectExpr(
        "cast(id as string) as source_code", "id as target_concept_id", "'S' as target_standard_concept",
        "cast(null as string) as target_invalid_reason", "'Condition' as target_domain_id")
    events = spark.range(5000).selectExpr("cast(id % 10 as string) as code")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mapped = vocabulary.map_codes(events, "code", vocabulary.standard_targets(codes, "Condition"), None)
        assert "hashpartitioning" not in mapped._jdf.queryExecution().executedPlan().toString()
        assert mapped.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_visits_are_joined_once(spark, tmp_path):
    encounters = spark.createDataFrame(
        [(f"e{i}", f"p{i % 5}", "ambulatory", f"2020-01-{i + 1:02} 08:00:00", f"2020-01-{i + 1:02} 09:00:00", "d") for i in range(20)],
        "id string, patient string, encounterclass string, start string, stop string, provider string").select(
        "id", "patient", "encounterclass", F.col("start").cast("timestamp_ntz").alias("start"), F.col("stop").cast("timestamp_ntz").alias("stop"), "provider")
    encounters.write.parquet(f"{tmp_path}/encounters")
    encounters = spark.read.parquet(f"{tmp_path}/encounters")
    providers = spark.createDataFrame([("d", 1)], "provider_source_value string, provider_id bigint")
    persons = spark.createDataFrame([(f"p{i}", i) for i in range(5)], "person_source_value string, person_id bigint")
    candidates = visits.all_visits(encounters)
    # As for tables too large to be sent to all tasks.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        final = visits.final_visit_ids(visits.assign_visit_candidates(encounters, candidates)).localCheckpoint()
        context = visits.encounter_context(encounters, final, providers)
        chosen = visits.visit_occurrence(candidates, final, persons, context.localCheckpoint())
        plan = chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert chosen.count() == 20
    # Chosen visits, persons and encounters are joined once, not once more for the previous visit.
    assert plan.count("SortMergeJoin") == 3
