"""What late lines change: each report over all lines and without late ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.plans.quality import LATE_AFTER_SECONDS
from termtally.session import ensure_checkpoint_dir, new_work_dir
from termtally.sources import exports, tables


def with_lateness(records: DataFrame) -> DataFrame:
    """``records`` with ``late``: received more than 120 days after the first
    record of the same semester text.

    Records are saved once, as every report reads them.  So are the first arrivals:
    Spark then knows how large they are before it plans the reports, and moves no records
    to join them unless there are too many semester texts to send to all tasks."""
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    rows = records.checkpoint()
    arrivals = f"{new_work_dir(spark, 'late_lines')}/first_arrivals"
    rows.groupBy("semester").agg(F.min(F.unix_micros("received_at")).alias("_first")).write.parquet(arrivals)
    first = spark.read.parquet(arrivals)
    late = F.unix_micros("received_at") - F.col("_first") > LATE_AFTER_SECONDS * 1_000_000
    return rows.join(first, "semester").withColumn("late", late).drop("_first")


def _answers(classes: DataFrame, departments: DataFrame) -> DataFrame:
    """(report, semester, item): what each report names for a semester."""
    def named(report: str, answer: DataFrame, item: Column) -> DataFrame:
        return answer.select(F.lit(report).alias("report"), "semester", item.cast("string").alias("item"))

    return reduce(DataFrame.unionByName, [
        named("popular_course_report", stages.most_popular(stages.course_totals(classes)), F.col("course")),
        named("building_weekdays_report", stages.busiest(stages.building_day_sets(classes)), F.col("building")),
        named("fewest_rooms_report", stages.fewest(stages.department_room_counts(departments)), F.col("department")),
        named("capacity_band_report", stages.in_band(stages.building_capacity_totals(classes)),
              F.col("building_count")),
        named("busiest_weekdays_report", stages.top_weekdays(stages.weekday_counts(classes)),
              F.concat(F.col("rank").cast("string"), F.col("day"))),
    ])


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and semester, whether its answer changes without late lines.

    The two answers are compared item by item, so long lists of ties are never
    gathered in one row."""
    keep = ("line_id", "received_at")
    classes = with_lateness(exports.class_records(tables.class_lines(spark, data_dir), keep))
    departments = with_lateness(exports.department_records(tables.department_lines(spark, data_dir), keep))
    on_time = _answers(classes.where(~F.col("late")), departments.where(~F.col("late")))
    both = (_answers(classes, departments).withColumn("side", F.lit(1))
            .unionByName(on_time.withColumn("side", F.lit(2))))
    return (both.groupBy("report", "semester", "item").agg(F.sum("side").alias("sides"))
            .groupBy("report", "semester").agg(F.max(F.col("sides") != 3).alias("changed"),
                                               F.max(F.col("sides") != 2).alias("_present"))
            .where("_present").drop("_present"))


def _on_time_sql(records: str) -> str:
    return ("SELECT * FROM (SELECT *, min(received_at) OVER (PARTITION BY semester) AS first "
            f"FROM ({records})) WHERE epoch_us(received_at) - epoch_us(first) <= {LATE_AFTER_SECONDS * 1_000_000}")


def _answers_sql(classes: str, departments: str) -> str:
    """One text per report and semester."""
    def listed(report: str, answer: str, item: str, order: str) -> str:
        return (f"SELECT '{report}' AS report, semester, string_agg(CAST({item} AS VARCHAR), '|' ORDER BY {order}) "
                f"AS answer FROM ({answer}) GROUP BY semester")

    return " UNION ALL ".join([
        listed("popular_course_report", q.most_popular(q.course_totals(classes)), "course", "course"),
        listed("building_weekdays_report", q.busiest(q.building_days(classes)), "building", "building"),
        listed("fewest_rooms_report", q.fewest(q.department_rooms(departments)), "department", "department"),
        listed("capacity_band_report", q.in_band(q.capacity_totals(classes)), "building_count", "building_count"),
        listed("busiest_weekdays_report", q.top_weekdays(q.weekday_counts(classes)), "day", "rank")])


_CLASSES, _DEPARTMENTS = q.class_records(extra=", received_at"), q.department_records(extra=", received_at")

LATE_LINE_IMPACT_SQL = (
    "SELECT a.report, a.semester, a.answer IS DISTINCT FROM b.answer AS changed "
    f"FROM ({_answers_sql(_CLASSES, _DEPARTMENTS)}) a "
    f"LEFT JOIN ({_answers_sql(_on_time_sql(_CLASSES), _on_time_sql(_DEPARTMENTS))}) b "
    "ON a.report = b.report AND a.semester = b.semester")
