"""A key holding a third of all rows: results stay whole and exact, and the
aggregates combine it map-side before the shuffle.  Rows are made up for
the tests."""

import collections
import random

from termtally.plans import stages


def _records(spark, n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        building = "KRL" if hot else f"B{rng.randrange(60)}"
        course = "Hot Course" if hot else f"Course {rng.randrange(200)}"
        semester = "Fall 2030" if hot or rng.random() < 0.5 else "Spring 2031"
        days = rng.choice(["MWF", "TTH", "M-F", "S", "TBA", "UNKWN"])
        rows.append((i, semester, f"{building} {rng.randrange(100)}", days, course,
                     rng.randrange(0, 200), rng.randrange(1, 60)))
    return rows, spark.createDataFrame(
        rows, "section_id long, semester string, location string, days string, course string, "
              "enrolled int, capacity int").repartition(7)


def test_hot_course_totals_are_exact(spark):
    rows, df = _records(spark)
    expected = collections.Counter()
    for _, sem, _, _, course, enrolled, _ in rows:
        expected[(sem.replace(" ", ""), course.replace(" ", ""))] += enrolled
    got = {(r.semester, r.course): r.total_enrolled for r in stages.course_totals(df).collect()}
    assert got == dict(expected)
    plan = stages.course_totals(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_hot_building_capacity_and_band(spark):
    rows, df = _records(spark)
    totals = collections.Counter()
    for _, sem, loc, _, _, _, cap in rows:
        totals[(sem.replace(" ", ""), loc.split(" ")[0])] += cap
    got = {(r.semester, r.building): r.total_capacity
           for r in stages.building_capacity_totals(df).collect()}
    assert got == dict(totals)
    band = {r.semester: r.building_count for r in stages.in_band(stages.building_capacity_totals(df)).collect()}
    for sem in {k[0] for k in totals}:
        assert band[sem] == sum(1 for k, v in totals.items() if k[0] == sem and 100 < v < 150)


def test_results_ignore_shuffle_partitions(spark):
    _, df = _records(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(sorted(tuple(r) for r in
                               stages.top_weekdays(stages.weekday_counts(df)).collect()))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
