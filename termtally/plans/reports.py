"""The five per-semester reports over the split record tables, and their
first-level aggregates.

=============================  ==================================  =========
job                            answer                              input
=============================  ==================================  =========
course_enrollment              enrollment per semester and title   sections
building_days                  distinct weekdays per building      sections
department_rooms               distinct rooms per department       dept rows
building_capacity              seats offered per building          sections
weekday_meetings               meetings per weekday                sections
most_popular_course            top course per semester             sections
busiest_buildings              buildings on the most weekdays      sections
departments_with_fewest_rooms  departments with fewest rooms       dept rows
buildings_in_capacity_band     buildings with 100 < seats < 150    sections
busiest_weekdays               three busiest weekdays, ranked      sections
=============================  ==================================  =========

Each ``*_SQL`` constant states the same answer in DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.sources import tables


def _sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.class_section_records(spark, data_dir)


def _dept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.department_sections(spark, data_dir)


def course_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total enrollment per compacted semester and course title."""
    return stages.course_totals(_sections(spark, data_dir))


def building_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct meeting weekdays of each building per semester."""
    return stages.building_day_sets(_sections(spark, data_dir))


def department_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rooms of each department per semester."""
    return stages.department_room_sets(_dept_rows(spark, data_dir))


def building_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats offered per building and semester."""
    return stages.building_capacity_totals(_sections(spark, data_dir))


def weekday_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings per weekday and semester."""
    return stages.weekday_counts(_sections(spark, data_dir))


def most_popular_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, the course title with the highest total enrollment."""
    return stages.most_popular(course_enrollment(spark, data_dir))


def busiest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, every building in use on the most distinct weekdays."""
    return stages.busiest(building_days(spark, data_dir))


def departments_with_fewest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, every department that used the fewest distinct rooms."""
    return stages.fewest(stages.department_room_counts(_dept_rows(spark, data_dir)))


def buildings_in_capacity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, buildings offering strictly between 100 and 150 seats."""
    return stages.in_band(building_capacity(spark, data_dir))


def busiest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester, the three weekdays with the most meetings, ranked."""
    return stages.top_weekdays(weekday_meetings(spark, data_dir))


COURSE_ENROLLMENT_SQL = q.course_totals(q.TYPED_SECTIONS)
BUILDING_DAYS_SQL = q.building_days(q.TYPED_SECTIONS)
DEPARTMENT_ROOMS_SQL = q.department_rooms("SELECT * FROM department_sections")
BUILDING_CAPACITY_SQL = q.capacity_totals(q.TYPED_SECTIONS)
WEEKDAY_MEETINGS_SQL = q.weekday_counts(q.TYPED_SECTIONS)
MOST_POPULAR_COURSE_SQL = q.most_popular(COURSE_ENROLLMENT_SQL)
BUSIEST_BUILDINGS_SQL = q.busiest(BUILDING_DAYS_SQL)
DEPARTMENTS_WITH_FEWEST_ROOMS_SQL = q.fewest(DEPARTMENT_ROOMS_SQL)
BUILDINGS_IN_CAPACITY_BAND_SQL = q.in_band(BUILDING_CAPACITY_SQL)
BUSIEST_WEEKDAYS_SQL = q.top_weekdays(WEEKDAY_MEETINGS_SQL)
