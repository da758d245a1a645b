"""Physical-plan checks: no Python evaluation in the jobs, pruned scans, and
partial top-k before the per-semester shuffle."""

import pytest

from pyspark.sql import functions as F

from termtally.plans import analytics, impact, quality, reports, row_rules


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [reports.most_popular_course, reports.busiest_buildings,
        reports.departments_with_fewest_rooms, reports.buildings_in_capacity_band,
        reports.busiest_weekdays, row_rules.read_class_schedule, analytics.semester_summary,
        quality.class_feed_profile]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [reports.most_popular_course, reports.busiest_weekdays])
def test_partial_top_k_before_shuffle(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.most_popular_course(spark, sf0001))
    assert "ReadSchema: struct<semester:string,location:string,course:string,enrolled:string>" in plan


def test_lines_are_split_once(spark, sf0001):
    plan = _plan(row_rules.read_class_schedule(spark, sf0001))
    assert plan.count("split(") == 1


def test_no_job_funnels_into_one_partition(spark, sf0001):
    from termtally.jobs import JOBS
    skip = ("_stream", "_report", "_resume", "land_", "write_", "report_suite", "quarantine",
            "catch_up", "forecast", "components")
    for name, job in JOBS.items():
        if any(s in name for s in skip):
            continue
        plan = _plan(job(spark, sf0001))
        assert "SinglePartition" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


@pytest.mark.parametrize("job,shuffles", [
    (reports.most_popular_course, 2), (reports.busiest_buildings, 2),
    (reports.departments_with_fewest_rooms, 3), (reports.buildings_in_capacity_band, 2),
    (reports.busiest_weekdays, 2), (reports.course_enrollment, 1),
], ids=lambda v: getattr(v, "__name__", str(v)))
def test_report_shuffle_counts(spark, sf0001, job, shuffles):
    """One shuffle for the first level, one to the per-semester step; the
    distinct room count adds one on (semester, department, room).  Reused
    shuffles run once."""
    import re
    df = job(spark, sf0001)
    df.collect()
    executed = _plan(df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning", executed)) - executed.count("ReusedExchange") == shuffles


@pytest.mark.parametrize("job", [reports.busiest_buildings, reports.departments_with_fewest_rooms])
def test_ties_are_not_gathered_by_semester(spark, sf0001, job):
    """A window would bring all tied rows of a semester into one task."""
    assert "Window" not in _plan(job(spark, sf0001))


def test_lateness_moves_no_records(spark):
    """The first arrivals of a few semesters are sent to the records, however many those are."""
    records = spark.range(200_000).select(
        F.concat(F.lit("Fall "), F.col("id") % 20).alias("semester"),
        F.timestamp_micros(F.col("id") * 86_400_000_000).alias("received_at"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "256k")
    try:
        rows = impact.with_lateness(records)
        assert "hashpartitioning" not in _plan(rows)
    finally:
        spark.conf.set(limit, before)
    assert rows.where("late").count() == 200_000 - 20 * 7  # days 0, 20, ... 120 are on time


def test_lateness_of_null_and_repeated_rows(spark):
    rows = [(1, "a", 0), (1, "a", 0), (2, "a", 121), (3, None, 0), (4, "b", None), (5, "", 500)]
    records = (spark.createDataFrame(rows, "line_id long, semester string, day long")
               .withColumn("received_at", F.timestamp_seconds(F.col("day") * 86_400)).drop("day"))
    assert sorted(tuple(r) for r in impact.with_lateness(records).select("line_id", "late").collect()) == [
        (1, False), (1, False), (2, True), (4, None), (5, False)]
