"""Finish a report from saved first-level aggregate lines instead of the
raw export, after an earlier run stopped between its two stages.

Saved lines are partial results: a key may appear on several lines, whose
values are added (totals, counts) or united (day sets, room lists).  Each
job writes one report line per semester below a new output folder and
returns the report rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.days import meeting_days
from termtally.plans import duckdb_rules as q
from termtally.plans import report_jobs, stages
from termtally.plans.text_io import busiest_weekdays_lines
from termtally.session import new_work_dir
from termtally.sources import aggregate_text as text
from termtally.sources import exports, tables

CATCH_UP_SINCE = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.saved_aggregates(spark, data_dir)


def saved_course_totals(saved: DataFrame) -> DataFrame:
    return (text.saved_counts(saved, text.COURSE_TOTALS)
            .select("semester", F.col("entity").alias("course"),
                    F.col("total").alias("total_enrolled")))


def saved_building_days(saved: DataFrame) -> DataFrame:
    """(semester, building, day_count) from the union of saved day letters."""
    letters = (text.saved_layout(saved, text.BUILDING_DAYS)
               .select("semester", F.col("entity").alias("building"),
                       F.explode(meeting_days("value")).alias("day")))
    return (letters.groupBy("semester", "building")
                   .agg(F.count_distinct("day").alias("day_count")))


def saved_department_rooms(saved: DataFrame) -> DataFrame:
    """(semester, department, room_count) from the union of saved room lists."""
    rooms = (text.saved_layout(saved, text.DEPARTMENT_ROOMS)
             .select("semester", F.col("entity").alias("department"),
                     F.explode(F.split("value", "/", -1)).alias("room"))
             .where(F.col("room") != ""))
    return (rooms.groupBy("semester", "department")
                 .agg(F.count_distinct("room").alias("room_count")))


def saved_building_capacity(saved: DataFrame) -> DataFrame:
    return (text.saved_counts(saved, text.BUILDING_CAPACITY)
            .select("semester", F.col("entity").alias("building"),
                    F.col("total").alias("total_capacity")))


def saved_weekday_counts(saved: DataFrame) -> DataFrame:
    return (text.saved_counts(saved, text.WEEKDAY_COUNTS)
            .select("semester", F.col("entity").alias("day"), F.col("total").alias("meetings")))


def popular_course_resume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Most popular course per semester from saved course totals."""
    out = out or new_work_dir(spark, "popular_course_resume")
    report = stages.most_popular(saved_course_totals(_saved(spark, data_dir)))
    return report_jobs.save_report(spark, report, report_jobs.popular_course_lines, out)


def building_weekdays_resume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Busiest buildings per semester from saved building day sets."""
    out = out or new_work_dir(spark, "building_weekdays_resume")
    report = stages.busiest(saved_building_days(_saved(spark, data_dir)))
    return report_jobs.save_report(spark, report, report_jobs.busiest_buildings_lines, out)


def fewest_rooms_resume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Departments with the fewest rooms per semester from saved room lists."""
    out = out or new_work_dir(spark, "fewest_rooms_resume")
    report = stages.fewest(saved_department_rooms(_saved(spark, data_dir)))
    return report_jobs.save_report(spark, report, report_jobs.fewest_rooms_lines, out)


def capacity_band_resume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Buildings in the capacity band per semester from saved totals."""
    out = out or new_work_dir(spark, "capacity_band_resume")
    report = stages.in_band(saved_building_capacity(_saved(spark, data_dir)))
    return report_jobs.save_report(spark, report, report_jobs.capacity_band_lines, out)


def busiest_weekdays_resume(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three busiest weekdays per semester from saved weekday counts."""
    out = out or new_work_dir(spark, "busiest_weekdays_resume")
    report = stages.top_weekdays(saved_weekday_counts(_saved(spark, data_dir)))
    return report_jobs.save_report(spark, report, busiest_weekdays_lines, out)


def course_totals_catch_up(spark: SparkSession, data_dir: str, out: str | None = None,
                           since: datetime.datetime = CATCH_UP_SINCE) -> DataFrame:
    """Saved course totals plus the totals of export lines received since
    ``since``; the merged totals are saved as the new first-level aggregate
    (text layout, typed Parquet beside it) and returned."""
    out = out or new_work_dir(spark, "course_totals_catch_up")
    saved = saved_course_totals(_saved(spark, data_dir))
    new_lines = tables.class_lines(spark, data_dir).where(F.col("received_at") >= F.lit(since))
    fresh = stages.course_totals(exports.class_records(new_lines))
    merged = (saved.unionByName(fresh)
                   .groupBy("semester", "course")
                   .agg(F.sum("total_enrolled").alias("total_enrolled")))
    typed = report_jobs.save_table(spark, merged, f"{out}/course_totals.parquet")
    text.write_aggregate_setting_aside(typed, f"{out}/course_totals",
                                       f"{out}/course_totals_rejected", text.COURSE_TOTALS)
    return typed


# ---- check SQL ----------------------------------------------------------------

def _saved_parts(layout: str) -> str:
    """(semester, entity, value) of saved lines of one layout."""
    if layout == "building_capacity":
        sem = "regexp_extract(key, '([^/]*)$', 1)"
        ent = f"left(key, length(key) - length({sem}) - 1)"
        has = "contains(key, '/')"
    else:
        sem = "split_part(key, '_', 1)"
        ent = "substr(key, strpos(key, '_') + 1)"
        has = "contains(key, '_')"
    return (f"SELECT {sem} AS semester, {ent} AS entity, value FROM ("
            "SELECT split_part(line, chr(9), 1) AS key, substr(line, strpos(line, chr(9)) + 1) AS value "
            f"FROM saved_aggregates WHERE layout = '{layout}' AND strpos(line, chr(9)) > 0) WHERE {has}")


def _saved_sum(layout: str, entity: str, total: str) -> str:
    return (f"SELECT semester, entity AS {entity}, CAST(sum(v) AS BIGINT) AS {total} FROM ("
            f"SELECT semester, entity, {q.count('value')} AS v FROM ({_saved_parts(layout)})) "
            "WHERE v IS NOT NULL GROUP BY 1, 2")


_SAVED_BUILDING_DAYS = (
    "SELECT semester, building, CAST(count(DISTINCT day) AS BIGINT) AS day_count FROM ("
    f"SELECT semester, entity AS building, unnest({q.chars('value')}) AS day "
    f"FROM ({_saved_parts('building_days')})) GROUP BY 1, 2")

_SAVED_DEPARTMENT_ROOMS = (
    "SELECT semester, department, CAST(count(DISTINCT room) AS BIGINT) AS room_count FROM ("
    "SELECT semester, entity AS department, unnest(string_split(value, '/')) AS room "
    f"FROM ({_saved_parts('department_rooms')})) WHERE room <> '' GROUP BY 1, 2")

POPULAR_COURSE_RESUME_SQL = q.most_popular(_saved_sum("course_totals", "course", "total_enrolled"))
BUILDING_WEEKDAYS_RESUME_SQL = q.busiest(_SAVED_BUILDING_DAYS)
FEWEST_ROOMS_RESUME_SQL = q.fewest(_SAVED_DEPARTMENT_ROOMS)
CAPACITY_BAND_RESUME_SQL = q.in_band(_saved_sum("building_capacity", "building", "total_capacity"))
BUSIEST_WEEKDAYS_RESUME_SQL = q.top_weekdays(_saved_sum("weekday_counts", "day", "meetings"))

COURSE_TOTALS_CATCH_UP_SQL = (
    "SELECT semester, course, CAST(sum(total_enrolled) AS BIGINT) AS total_enrolled FROM ("
    f"{_saved_sum('course_totals', 'course', 'total_enrolled')} UNION ALL "
    + q.course_totals(q.class_records(
        "(SELECT * FROM class_lines WHERE received_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00')"))
    + ") GROUP BY 1, 2")
