"""Row-level jobs: the scans, filters and projections of the reports, each
applied on its own to a whole table so its rule can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.functions.days import day_code
from termtally.functions.text import building_of, compacted, count_of
from termtally.operators.filters import (
    located_department_rows as _located_department_rows,
    located_sections as _located_sections,
    scheduled_sections as _scheduled_sections,
)
from termtally.operators.projections import meetings
from termtally.plans import duckdb_rules as q
from termtally.sources import exports, tables


def read_class_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field lines of the class export as typed records."""
    return exports.read_class_schedule(tables.class_lines(spark, data_dir))


def read_department_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-field lines of the department export as records."""
    return exports.read_department_schedule(tables.department_lines(spark, data_dir))


def located_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sections with a real location."""
    return _located_sections(tables.class_sections(spark, data_dir))


def located_department_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department rows whose location holds no 'arr' and is not unknown."""
    return _located_department_rows(tables.department_sections(spark, data_dir))


def scheduled_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sections with a usable meeting pattern."""
    return _scheduled_sections(tables.class_sections(spark, data_dir))


def compact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-free semester and course keys of every section."""
    return tables.class_sections(spark, data_dir).select(
        "section_id", compacted("semester").alias("semester_key"),
        compacted("course").alias("course_key"))


def with_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building code of every section's location."""
    return tables.class_sections(spark, data_dir).select(
        "section_id", "location", building_of("location").alias("building"))


def typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment and capacity of every section as int, null when bad."""
    return tables.class_sections(spark, data_dir).select(
        "section_id", count_of("enrolled").alias("enrolled"),
        count_of("capacity").alias("capacity"))


def normalize_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day code of every section's meeting pattern."""
    return tables.class_sections(spark, data_dir).select(
        "section_id", "days", day_code("days").alias("day_code"))


def explode_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weekly meeting of located, scheduled sections."""
    return meetings(tables.class_sections(spark, data_dir),
                    keep=("section_id", "semester", "location"))


def _select_all(table: str) -> str:
    return f"SELECT * FROM {table}"


READ_CLASS_SCHEDULE_SQL = q.class_records()
READ_DEPARTMENT_SCHEDULE_SQL = q.department_records()
LOCATED_SECTIONS_SQL = f"SELECT * FROM class_sections WHERE {q.located('location')}"
LOCATED_DEPARTMENT_ROWS_SQL = (
    f"SELECT * FROM department_sections WHERE {q.dept_located('location')}")
SCHEDULED_SECTIONS_SQL = f"SELECT * FROM class_sections WHERE {q.scheduled('days')}"
COMPACT_KEYS_SQL = (f"SELECT section_id, {q.compact('semester')} AS semester_key, "
                    f"{q.compact('course')} AS course_key FROM class_sections")
WITH_BUILDING_SQL = (f"SELECT section_id, location, {q.building('location')} AS building "
                     f"FROM class_sections")
TYPED_MEASURES_SQL = (f"SELECT section_id, {q.count('enrolled')} AS enrolled, "
                      f"{q.count('capacity')} AS capacity FROM class_sections")
NORMALIZE_DAYS_SQL = f"SELECT section_id, days, {q.day_code('days')} AS day_code FROM class_sections"
EXPLODE_MEETINGS_SQL = q.meetings(_select_all("class_sections"), "section_id, semester, location")
