"""Links between two hospitals' patients against a comparison of all pairs."""

import datetime as dt
import random

from cdmflow.operators.linkage import link_patients

_SCHEMA = "id string, first string, last string, birthdate date"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _same_birth(a, b) -> bool:
    return a is not None and b is not None and (a == b or (a.year, a.month, a.day) == (b.year, b.day, b.month))


def _misspelt(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "a", "é", "B"]) + name[at + rng.randrange(2):]
    return name


def test_links_equal_those_of_all_pairs(spark):
    # Made-up names over few letters, so that many are a few edits apart.
    rng = random.Random(5)
    days = [dt.date(1980, 3, 4), dt.date(1980, 4, 3), dt.date(1980, 3, 14), None]
    theirs = [(f"a{i:03}", "".join(rng.choices("abé", k=rng.randrange(6))), "".join(rng.choices("abB", k=rng.randrange(7))), rng.choice(days))
              for i in range(150)]
    ours = [(f"b{i:03}", _misspelt(rng, first), _misspelt(rng, last), rng.choice(days)) for i, (_, first, last, _) in enumerate(theirs)]
    ours.append(("b-none", None, None, days[0]))
    found = {r.patient_b: (r.edits, r.patient_a) for r in link_patients(
        spark.createDataFrame(ours, _SCHEMA), spark.createDataFrame(theirs, _SCHEMA)).collect()}
    full = lambda p: f"{p[1] or ''} {p[2] or ''}".lower()
    for b in ours:
        near = [(_edits(full(a), full(b)), a[0]) for a in theirs if _same_birth(a[3], b[3])]
        assert found.pop(b[0]) == min((n for n in near if n[0] <= 2), default=(None, None)), b
    assert not found


def test_no_patients(spark):
    assert link_patients(spark.createDataFrame([], _SCHEMA), spark.createDataFrame([], _SCHEMA)).count() == 0


def _rows_joined(df) -> int:
    """The most rows that any join of a query gives."""
    df.collect()
    plans, most = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif "QueryStage" in plan.nodeName():
            plans.append(plan.plan())
        if "Join" in plan.nodeName():
            most = max(most, plan.metrics().apply("numOutputRows").value())
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return most


def test_patients_with_equal_names_and_birthdates_are_compared_once(spark):
    # Made-up patients: 300 namesakes born on one day at each hospital.
    born = dt.date(1980, 3, 4)
    theirs = spark.createDataFrame([(f"a{i:03}", "ann", "lee", born) for i in range(300)], _SCHEMA)
    ours = spark.createDataFrame([(f"b{i:03}", "ann", "lea", born) for i in range(300)], _SCHEMA)
    links = link_patients(ours, theirs)
    assert {(r.patient_a, r.edits) for r in links.collect()} == {("a000", 1)}
    assert links.count() == 300
    assert 0 < _rows_joined(links) <= 300
