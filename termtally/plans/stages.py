"""The first and second stage of each report, as DataFrame -> DataFrame.

Class inputs are *records*: rows with ``semester``, ``location``, ``days``,
``course`` (text as exported) and int ``enrolled`` / ``capacity``, whether
they come from ``class_sections`` (:func:`class_section_records`) or from
raw export lines (:func:`termtally.sources.exports.class_records`).
Department inputs have ``semester``, ``department`` and ``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.days import week_position
from termtally.functions.text import building_of, compacted, room_of
from termtally.operators import aggregates, ranking
from termtally.operators.filters import located_department_rows, located_sections
from termtally.operators.projections import meetings, typed_measures
from termtally.sources import tables

BAND_LOW = 100
BAND_HIGH = 150
TOP_WEEKDAYS = 3


def class_section_records(spark, data_dir: str) -> DataFrame:
    """``class_sections`` with its counts converted to int."""
    return typed_measures(tables.class_sections(spark, data_dir))


# ---- first stages -----------------------------------------------------------

def course_enrollment_inputs(records: DataFrame) -> DataFrame:
    """Located rows keyed by compacted semester and course."""
    return located_sections(records).select(
        compacted("semester").alias("semester"),
        compacted("course").alias("course"),
        "enrolled")


def course_totals(records: DataFrame) -> DataFrame:
    """(semester, course, total_enrolled) per compacted semester and title."""
    return aggregates.course_enrollment(course_enrollment_inputs(records))


def building_meetings(records: DataFrame) -> DataFrame:
    """Meetings with their building; semester as given."""
    return (meetings(records, keep=("semester", "location"))
            .select("semester", building_of("location").alias("building"), "day"))


def building_day_sets(records: DataFrame) -> DataFrame:
    """(semester, building, day_set, day_count)."""
    return aggregates.building_days(building_meetings(records))


def building_capacity_inputs(records: DataFrame) -> DataFrame:
    return located_sections(records).select(
        compacted("semester").alias("semester"),
        building_of("location").alias("building"),
        "capacity")


def building_capacity_totals(records: DataFrame) -> DataFrame:
    """(semester, building, total_capacity) with compacted semester."""
    return aggregates.building_capacity(building_capacity_inputs(records))


def weekday_meeting_inputs(records: DataFrame) -> DataFrame:
    return meetings(records, keep=("semester",))


def weekday_counts(records: DataFrame) -> DataFrame:
    """(semester, day, meetings) with semester as given."""
    return aggregates.weekday_meetings(weekday_meeting_inputs(records))


def department_room_inputs(dept_rows: DataFrame) -> DataFrame:
    """Dept-located rows: compacted semester and department, stripped room."""
    return located_department_rows(dept_rows).select(
        compacted("semester").alias("semester"),
        compacted("department").alias("department"),
        room_of("location").alias("room"))


def department_room_sets(dept_rows: DataFrame) -> DataFrame:
    """(semester, department, room_set, room_count)."""
    return aggregates.department_rooms(department_room_inputs(dept_rows))


def department_room_counts(dept_rows: DataFrame) -> DataFrame:
    """(semester, department, room_count) without building the room sets."""
    return aggregates.department_room_counts(department_room_inputs(dept_rows))


# ---- second stages ----------------------------------------------------------

def most_popular(course_totals_df: DataFrame) -> DataFrame:
    """Per semester the course with the largest positive total (smallest title
    on ties), or ('', 0)."""
    return ranking.argmax_per_group(course_totals_df, "semester", "course", "total_enrolled")


def busiest(building_days_df: DataFrame) -> DataFrame:
    """Per semester every building at the largest day_count."""
    return ranking.max_with_ties(
        building_days_df.select("semester", "building", "day_count"), "semester", "day_count")


def fewest(room_counts_df: DataFrame) -> DataFrame:
    """Per semester every department at the smallest room_count."""
    return ranking.min_with_ties(
        room_counts_df.select("semester", "department", "room_count"), "semester", "room_count")


def in_band(capacity_totals_df: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH) -> DataFrame:
    """Per semester the number of buildings with low < total < high."""
    return aggregates.count_in_band(capacity_totals_df, "semester", "total_capacity", low, high)


def weekday_order():
    """Report order of days: meetings descending, week position, code point."""
    return [F.desc("meetings"), week_position("day"), F.asc("day")]


def top_weekdays(weekday_counts_df: DataFrame, k: int = TOP_WEEKDAYS) -> DataFrame:
    """Per semester the k days with the most meetings, ranked 1..k."""
    return (ranking.top_k_per_group(weekday_counts_df, "semester", weekday_order(), k)
            .select("semester", "rank", "day", "meetings"))
