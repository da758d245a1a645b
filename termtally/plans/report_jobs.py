"""Whole report jobs: raw export lines in, first-level aggregate and final
report written as text, final report rows returned.

Each job writes below one output folder, refusing to overwrite anything:

* ``first_level.parquet``  the typed first-level aggregate; the later steps
  read it back, which cuts the lineage and means a lost executor never
  re-runs the scan of the export;
* ``first_level``          the same rows in the saved-aggregate text layout;
* ``report.parquet``       the typed final report, computed once;
* ``report``               one text line per semester, in semester byte order;
* ``*_rejected``           rows that the text layouts cannot hold without
  ambiguity (for example a room named ``ZH 445/3``), kept as Parquet with
  the reason instead of being written as misleading text.

The returned DataFrame is the saved final report.  Any failing step raises and stops the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.plans.text_io import busiest_weekdays_lines
from termtally.session import new_work_dir
from termtally.sources import aggregate_text as text
from termtally.sources import exports, tables


def save_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (failing if ``path`` exists) and return a scan
    of what was written."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.class_records(tables.class_lines(spark, data_dir))


def _department_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.department_records(tables.department_lines(spark, data_dir))


def _first_level(spark, first: DataFrame, out: str, layout: text.Layout) -> DataFrame:
    saved = save_table(spark, first, f"{out}/first_level.parquet")
    text.write_aggregate_setting_aside(saved, f"{out}/first_level",
                                       f"{out}/first_level_rejected", layout)
    return saved


def save_report(spark: SparkSession, report: DataFrame, lines: Callable[[DataFrame], DataFrame],
                out: str) -> DataFrame:
    """Compute a final report once: save it typed, write its text lines from
    what was saved, and return that."""
    saved = save_table(spark, report, f"{out}/report.parquet")
    text.write_report_setting_aside(lines(saved), f"{out}/report", f"{out}/report_rejected")
    return saved


def popular_course_lines(report: DataFrame) -> DataFrame:
    """``semester_course<TAB>total`` per semester."""
    return text.aggregate_lines(report, text.COURSE_TOTALS).select("semester", "line", "problem")


def busiest_buildings_lines(report: DataFrame) -> DataFrame:
    """``semester<TAB>count_building|...`` in building order."""
    return text.report_lines(
        report, order=[F.col("building")],
        entry=F.concat(F.col("day_count").cast("string"), F.lit("_"), F.col("building")),
        check=[F.col("building")])


def fewest_rooms_lines(report: DataFrame) -> DataFrame:
    """``semester<TAB>count_department|...`` in department order; a department
    holding '_' or '|' is refused."""
    lines = text.report_lines(
        report, order=[F.col("department")],
        entry=F.concat(F.col("room_count").cast("string"), F.lit("_"), F.col("department")),
        check=[F.col("department")])
    bad_departments = (report.where(F.contains("department", F.lit("_")))
                             .select("semester").distinct()
                             .withColumn("_underscore", F.lit(True)))
    return (lines.join(bad_departments, "semester", "left")
                 .select("semester", "line",
                         F.coalesce(F.col("problem"),
                                    F.when(F.col("_underscore"),
                                           F.lit("department holds '_'"))).alias("problem")))


def capacity_band_lines(report: DataFrame) -> DataFrame:
    """``semester<TAB>count`` per semester."""
    sem: Column = F.col("semester")
    bad = sem.rlike(text.LINE_BREAK) | F.contains(sem, F.lit(text.TAB))
    return report.select(
        "semester", F.concat(sem, F.lit(text.TAB), F.col("building_count").cast("string")).alias("line"),
        F.when(bad, F.lit("tab or line break in semester")).alias("problem"))


def run_popular_course(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Class records -> course totals -> most popular course per semester."""
    first = _first_level(spark, stages.course_totals(records), out, text.COURSE_TOTALS)
    return save_report(spark, stages.most_popular(first), popular_course_lines, out)


def run_building_weekdays(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Class records -> building day sets -> busiest buildings per semester."""
    first = _first_level(spark, stages.building_day_sets(records), out, text.BUILDING_DAYS)
    return save_report(spark, stages.busiest(first), busiest_buildings_lines, out)


def run_fewest_rooms(spark: SparkSession, dept_records: DataFrame, out: str) -> DataFrame:
    """Department records -> room lists -> departments with the fewest rooms."""
    first = _first_level(spark, stages.department_room_sets(dept_records), out,
                         text.DEPARTMENT_ROOMS)
    return save_report(spark, stages.fewest(first), fewest_rooms_lines, out)


def run_capacity_band(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Class records -> building capacity -> buildings in the 100-150 band."""
    first = _first_level(spark, stages.building_capacity_totals(records), out,
                         text.BUILDING_CAPACITY)
    return save_report(spark, stages.in_band(first), capacity_band_lines, out)


def run_busiest_weekdays(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Class records -> weekday counts -> three busiest weekdays."""
    first = _first_level(spark, stages.weekday_counts(records), out, text.WEEKDAY_COUNTS)
    return save_report(spark, stages.top_weekdays(first), busiest_weekdays_lines, out)


def popular_course_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``class_lines`` to the most popular course per semester."""
    return run_popular_course(spark, _class_records(spark, data_dir),
                              out or new_work_dir(spark, "popular_course_report"))


def building_weekdays_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``class_lines`` to the busiest buildings per semester."""
    return run_building_weekdays(spark, _class_records(spark, data_dir),
                                 out or new_work_dir(spark, "building_weekdays_report"))


def fewest_rooms_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``department_lines`` to the departments with fewest rooms."""
    return run_fewest_rooms(spark, _department_records(spark, data_dir),
                            out or new_work_dir(spark, "fewest_rooms_report"))


def capacity_band_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``class_lines`` to the buildings in the capacity band."""
    return run_capacity_band(spark, _class_records(spark, data_dir),
                             out or new_work_dir(spark, "capacity_band_report"))


def busiest_weekdays_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``class_lines`` to the three busiest weekdays."""
    return run_busiest_weekdays(spark, _class_records(spark, data_dir),
                                out or new_work_dir(spark, "busiest_weekdays_report"))


_CLASS_RECORDS = q.class_records()
_DEPT_RECORDS = q.department_records()

POPULAR_COURSE_REPORT_SQL = q.most_popular(q.course_totals(_CLASS_RECORDS))
BUILDING_WEEKDAYS_REPORT_SQL = q.busiest(q.building_days(_CLASS_RECORDS))
FEWEST_ROOMS_REPORT_SQL = q.fewest(q.department_rooms(_DEPT_RECORDS))
CAPACITY_BAND_REPORT_SQL = q.in_band(q.capacity_totals(_CLASS_RECORDS))
BUSIEST_WEEKDAYS_REPORT_SQL = q.top_weekdays(q.weekday_counts(_CLASS_RECORDS))
