"""Cheap estimates of per-semester figures, each within a stated error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
partial sketches are fixed-size and merge map-side, so no per-key set ever
crosses the shuffle.  Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import compacted
from termtally.operators.filters import located_sections
from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.sources import tables

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps 95% of
# estimates within 2% of the exact count, well inside the promised 5% + 1.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_department_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct rooms per (semester, department)."""
    rows = stages.department_room_inputs(tables.department_sections(spark, data_dir))
    return (rows.where(F.col("semester").isNotNull() & F.col("department").isNotNull()
                       & (F.col("room") != ""))
                .groupBy("semester", "department")
                .agg(F.approx_count_distinct("room", DISTINCT_RSD).alias("room_count_estimate")))


def approx_enrollment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of section enrollment per semester."""
    rows = (located_sections(stages.class_section_records(spark, data_dir))
            .where(F.col("semester").isNotNull() & F.col("enrolled").isNotNull())
            .select(compacted("semester").alias("semester"), "enrolled"))
    q_ = F.percentile_approx("enrolled", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("semester")
                .agg(F.count(F.lit(1)).alias("sections"), q_.alias("_q"))
                .select("semester", "sections",
                        F.col("_q")[0].cast("int").alias("p50"),
                        F.col("_q")[1].cast("int").alias("p90")))


def approx_heavy_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses holding at least 1% of a semester's positive enrollment.

    The per-course totals come from a hash aggregate whose map-side partial
    step already bounds the shuffle by distinct (semester, course) keys, so
    the totals are exact at no extra cost; only the semester total is joined
    back, a table of one row per semester.
    """
    totals = stages.course_totals(stages.class_section_records(spark, data_dir))
    positive = F.when(F.col("total_enrolled") > 0, F.col("total_enrolled")).otherwise(F.lit(0))
    semester_total = totals.groupBy("semester").agg(F.sum(positive).alias("_t"))
    return (totals.join(semester_total, "semester")
                  .where(F.col("total_enrolled") >= F.lit(HEAVY_SHARE) * F.col("_t"))
                  .select("semester", "course", F.col("total_enrolled").alias("total_estimate")))


def approx_distinct_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct course titles per semester."""
    rows = (located_sections(tables.class_sections(spark, data_dir))
            .select(compacted("semester").alias("semester"), compacted("course").alias("course"))
            .where(F.col("semester").isNotNull() & F.col("course").isNotNull()))
    return rows.groupBy("semester").agg(
        F.approx_count_distinct("course", DISTINCT_RSD).alias("courses_estimate"))


# Exact answers the estimates are checked against.
EXACT_DEPARTMENT_ROOM_COUNTS_SQL = (
    "SELECT semester, department, room_count "
    f"FROM ({q.department_rooms('SELECT * FROM department_sections')})")
EXACT_ENROLLMENT_RANKS_SQL = (
    "SELECT semester, enrolled FROM ("
    f"SELECT {q.compact('semester')} AS semester, enrolled FROM ({q.TYPED_SECTIONS}) "
    f"WHERE {q.located('location')} AND semester IS NOT NULL AND enrolled IS NOT NULL)")
EXACT_HEAVY_COURSES_SQL = (
    "SELECT semester, course, total_enrolled, t FROM (SELECT *, "
    "sum(CASE WHEN total_enrolled > 0 THEN total_enrolled ELSE 0 END) OVER (PARTITION BY semester) AS t "
    f"FROM ({q.course_totals(q.TYPED_SECTIONS)}))")
EXACT_DISTINCT_COURSES_SQL = (
    "SELECT semester, CAST(count(DISTINCT course) AS BIGINT) AS courses FROM ("
    f"SELECT {q.compact('semester')} AS semester, {q.compact('course')} AS course "
    f"FROM class_sections WHERE {q.located('location')}) "
    "WHERE semester IS NOT NULL AND course IS NOT NULL GROUP BY 1")
