"""Utilisation and enrollment analytics built on the report stages.

Each job takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
answers in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.days import day_code
from termtally.functions.rules import is_dept_located, is_located, is_scheduled
from termtally.functions.text import building_of, compacted, room_of, strip_controls
from termtally.operators import ranking
from termtally.operators.filters import located_department_rows, located_sections
from termtally.operators.projections import meetings
from termtally.plans import duckdb_rules as q
from termtally.plans import stages
from termtally.sources import tables

TOP_COURSES = 10
TOP_ROOMS = 5
TOP_BUILDINGS = 10
BAND_WIDTH = 50


def _records(spark, data_dir):
    return stages.class_section_records(spark, data_dir)


def instructor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections, distinct courses and distinct rooms of each instructor per
    semester.  Sections without a real room count as sections; a row loaded
    twice counts once."""
    filled = lambda value: F.when(value != "", value)
    rows = tables.department_sections(spark, data_dir).select(
        compacted("semester").alias("semester"), filled(strip_controls("instructor")).alias("instructor"), "row_id",
        filled(compacted("course_code")).alias("course"),
        F.when(is_dept_located("location"), filled(room_of("location"))).alias("room"))
    return (rows.where(F.col("semester").isNotNull() & F.col("instructor").isNotNull())
            .groupBy("semester", "instructor")
            .agg(F.count_distinct("row_id").alias("sections"), F.count_distinct("course").alias("courses"),
                 F.count_distinct("room").alias("rooms")))


def top_courses_per_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester the ten courses with the highest positive total, ranked."""
    totals = stages.course_totals(_records(spark, data_dir)).where(F.col("total_enrolled") > 0)
    return ranking.top_k_per_group(
        totals, "semester", [F.desc("total_enrolled"), F.asc("course")], TOP_COURSES,
        rank_type="int").select("semester", "rank", "course", "total_enrolled")


def building_weekday_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings per (semester, building, weekday): the utilisation grid."""
    return (stages.building_meetings(_records(spark, data_dir))
            .where(F.col("semester").isNotNull())
            .groupBy("semester", "building", "day")
            .agg(F.count(F.lit(1)).alias("meetings")))


def utilisation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings by semester, building and day with all subtotals and the grand
    total.  A flag tells a column that is summed over from a null value."""
    keys = {"semester": "all_semesters", "building": "all_buildings", "day": "all_days"}
    # The cube repeats its input eight times, so meetings are counted first.
    counted = (stages.building_meetings(_records(spark, data_dir))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("meetings")))
    return (counted.cube(*keys)
            .agg(*[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
                 F.sum("meetings").alias("meetings")))


def section_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled over offered seats per building and semester."""
    rows = (located_sections(_records(spark, data_dir))
            .select(compacted("semester").alias("semester"),
                    building_of("location").alias("building"), "enrolled", "capacity")
            .dropna(subset=["semester", "building", "enrolled", "capacity"]))
    sums = rows.groupBy("semester", "building").agg(
        F.sum(F.col("enrolled").cast("long")).alias("enrolled_sum"),
        F.sum(F.col("capacity").cast("long")).alias("capacity_sum"))
    return sums.withColumn(
        "fill_rate",
        F.when(F.col("capacity_sum") > 0,
               F.col("enrolled_sum").cast("double") / F.col("capacity_sum").cast("double")))


def over_enrolled_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections that enrolled more students than their capacity."""
    return (located_sections(_records(spark, data_dir))
            .where(F.col("enrolled").isNotNull() & F.col("capacity").isNotNull()
                   & (F.col("enrolled") > F.col("capacity")))
            .select("section_id", "semester", "course", "enrolled", "capacity",
                    (F.col("enrolled").cast("long") - F.col("capacity").cast("long")).alias("excess")))


def capacity_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per 50-seat band of total capacity, per semester."""
    totals = stages.building_capacity_totals(_records(spark, data_dir))
    band = (F.floor(F.col("total_capacity") / F.lit(BAND_WIDTH)) * BAND_WIDTH).cast("long")
    return (totals.groupBy("semester", band.alias("band_low"))
                  .agg(F.count(F.lit(1)).alias("buildings")))


def _year_of(semester):
    tail = F.substring(semester, -4, 4)
    return F.when((F.length(semester) >= 4) & tail.rlike(r"^[0-9]{4}\z"), tail.cast("int"))


def _yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment per course title and calendar year."""
    return (stages.course_totals(_records(spark, data_dir))
            .withColumn("year", _year_of(F.col("semester")))
            .where(F.col("year").isNotNull())
            .groupBy("course", "year")
            .agg(F.sum("total_enrolled").alias("total_enrolled")))


def course_offering_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken runs of years in which each course was taught."""
    # Within a run the year and its rank grow together, so their difference
    # stays the same and tells the runs of a course apart.
    rank = F.row_number().over(Window.partitionBy("course").orderBy("year"))
    return (_yearly_totals(spark, data_dir)
            .select("course", "year", (F.col("year") - rank).alias("run"))
            .groupBy("course", "run")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .select("course", "first_year", "last_year",
                    (F.col("last_year") - F.col("first_year") + 1).alias("years")))


def course_enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly enrollment per course title and the change from the year before."""
    yearly = _yearly_totals(spark, data_dir)
    w = Window.partitionBy("course").orderBy("year")
    prev_year, prev_total = F.lag("year").over(w), F.lag("total_enrolled").over(w)
    return (yearly.withColumn("previous_total",
                              F.when(prev_year == F.col("year") - 1, prev_total))
                  .withColumn("change", F.col("total_enrolled") - F.col("previous_total"))
                  .select("course", "year", "total_enrolled", "previous_total", "change"))


def department_room_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every department by rooms used per semester, fewest first."""
    counts = stages.department_room_counts(tables.department_sections(spark, data_dir))
    return (ranking.dense_rank_per_group(counts, "semester", "room_count", "room_rank")
            .select("semester", "department", "room_count", "room_rank"))


def day_pattern_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections per normalised meeting pattern and semester."""
    return (tables.class_sections(spark, data_dir)
            .where(is_located("location") & is_scheduled("days"))
            .select("semester", day_code("days").alias("day_code"))
            .where(F.col("day_code").isNotNull() & F.col("semester").isNotNull())
            .groupBy("semester", "day_code")
            .agg(F.count(F.lit(1)).alias("sections")))


def room_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms used by two or more departments in the same semester."""
    rows = stages.department_room_inputs(tables.department_sections(spark, data_dir))
    return (rows.where(F.col("semester").isNotNull() & F.col("department").isNotNull()
                       & (F.col("room") != ""))
                .groupBy("semester", "room")
                .agg(F.count_distinct("department").alias("departments"))
                .where(F.col("departments") >= 2))


def departments_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct departments teaching in each building per semester."""
    rows = (located_department_rows(tables.department_sections(spark, data_dir))
            .select(compacted("semester").alias("semester"),
                    compacted("department").alias("department"),
                    building_of("location").alias("building"))
            .where(F.col("semester").isNotNull() & F.col("department").isNotNull()))
    return rows.groupBy("semester", "building").agg(
        F.count_distinct("department").alias("departments"))


def building_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per number of distinct weekdays in use, per semester."""
    return (stages.building_day_sets(_records(spark, data_dir))
            .groupBy("semester", "day_count")
            .agg(F.count(F.lit(1)).alias("buildings")))


def semester_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections, courses, buildings, enrollment and seats per semester."""
    rows = (located_sections(_records(spark, data_dir))
            .where(F.col("semester").isNotNull())
            .select(compacted("semester").alias("semester"),
                    compacted("course").alias("course"),
                    building_of("location").alias("building"), "enrolled", "capacity"))
    return rows.groupBy("semester").agg(
        F.count(F.lit(1)).alias("sections"),
        F.count_distinct("course").alias("courses"),
        F.count_distinct("building").alias("buildings"),
        F.coalesce(F.sum(F.col("enrolled").cast("long")), F.lit(0).cast("long")).alias("total_enrolled"),
        F.coalesce(F.sum(F.col("capacity").cast("long")), F.lit(0).cast("long")).alias("total_capacity"))


def busiest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester the five rooms with the most weekly meetings, ranked."""
    counts = (meetings(tables.class_sections(spark, data_dir), keep=("semester", "location"))
              .select("semester", room_of("location").alias("room"))
              .where(F.col("semester").isNotNull() & (F.col("room") != ""))
              .groupBy("semester", "room").agg(F.count(F.lit(1)).alias("meetings")))
    return ranking.top_k_per_group(
        counts, "semester", [F.desc("meetings"), F.asc("room")], TOP_ROOMS,
        rank_type="int").select("semester", "rank", "room", "meetings")


def course_building_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester the courses taught in the most distinct buildings."""
    rows = (located_sections(tables.class_sections(spark, data_dir))
            .select(compacted("semester").alias("semester"), compacted("course").alias("course"),
                    building_of("location").alias("building"))
            .dropna(subset=["semester", "course", "building"]))
    spread = rows.groupBy("semester", "course").agg(
        F.count_distinct("building").alias("buildings"))
    return ranking.max_with_ties(spread, "semester", "buildings")


def building_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per semester the ten buildings offering the most seats, ranked."""
    totals = stages.building_capacity_totals(_records(spark, data_dir))
    return ranking.top_k_per_group(
        totals, "semester", [F.desc("total_capacity"), F.asc("building")], TOP_BUILDINGS,
        rank_type="int").select("semester", "rank", "building", "total_capacity")


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each semester's meetings that falls on each weekday."""
    counts = stages.weekday_counts(_records(spark, data_dir))
    # A semester's window holds one row per distinct day character.
    all_days = F.sum("meetings").over(Window.partitionBy("semester"))
    return counts.select("semester", "day", "meetings",
                         (F.col("meetings") / all_days).cast("double").alias("share"))


def cross_feed_room_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms the department feed lists for a semester that no class uses then."""
    def rooms(df):
        return (df.select(compacted("semester").alias("semester"), room_of("location").alias("room"))
                  .where(F.col("semester").isNotNull() & (F.col("room") != "")))
    dept = rooms(located_department_rows(tables.department_sections(spark, data_dir))).distinct()
    used = rooms(located_sections(tables.class_sections(spark, data_dir))).distinct()
    return dept.join(used, ["semester", "room"], "left_anti")


# ---- check SQL ----------------------------------------------------------------

_TOTALS = q.course_totals(q.TYPED_SECTIONS)
_CAPACITY = q.capacity_totals(q.TYPED_SECTIONS)
_WEEKDAYS = q.weekday_counts(q.TYPED_SECTIONS)
_DEPT_ROOMS = q.department_rooms("SELECT * FROM department_sections")
_DEPT_INPUT = q.department_rooms_input("SELECT * FROM department_sections")

TOP_COURSES_PER_SEMESTER_SQL = (
    "SELECT semester, CAST(rk AS INTEGER) AS rank, course, total_enrolled FROM ("
    "SELECT *, row_number() OVER (PARTITION BY semester ORDER BY total_enrolled DESC, course) AS rk "
    f"FROM ({_TOTALS}) WHERE total_enrolled > 0) WHERE rk <= {TOP_COURSES}")

BUILDING_WEEKDAY_MEETINGS_SQL = (
    f"SELECT semester, {q.building('location')} AS building, day, CAST(count(*) AS BIGINT) AS meetings "
    f"FROM ({q.meetings(q.TYPED_SECTIONS)}) WHERE semester IS NOT NULL GROUP BY 1, 2, 3")

UTILISATION_CUBE_SQL = (
    "SELECT semester, building, day, grouping(semester) = 1 AS all_semesters, grouping(building) = 1 AS all_buildings, "
    "grouping(day) = 1 AS all_days, count(*) AS meetings "
    f"FROM (SELECT semester, {q.building('location')} AS building, day FROM ({q.meetings(q.TYPED_SECTIONS)})) "
    "GROUP BY CUBE (semester, building, day) HAVING count(*) > 0")

SECTION_FILL_RATE_SQL = (
    "SELECT semester, building, CAST(sum(enrolled) AS BIGINT) AS enrolled_sum, "
    "CAST(sum(capacity) AS BIGINT) AS capacity_sum, "
    "CASE WHEN sum(capacity) > 0 THEN CAST(sum(enrolled) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) END AS fill_rate "
    f"FROM (SELECT {q.compact('semester')} AS semester, {q.building('location')} AS building, enrolled, capacity "
    f"FROM ({q.TYPED_SECTIONS}) WHERE {q.located('location')}) "
    "WHERE semester IS NOT NULL AND building IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL "
    "GROUP BY 1, 2")

OVER_ENROLLED_SECTIONS_SQL = (
    "SELECT section_id, semester, course, enrolled, capacity, "
    "CAST(enrolled AS BIGINT) - CAST(capacity AS BIGINT) AS excess "
    f"FROM ({q.TYPED_SECTIONS}) WHERE {q.located('location')} AND enrolled > capacity")

CAPACITY_BAND_HISTOGRAM_SQL = (
    f"SELECT semester, CAST({BAND_WIDTH} * floor(total_capacity / {BAND_WIDTH}) AS BIGINT) AS band_low, "
    f"CAST(count(*) AS BIGINT) AS buildings FROM ({_CAPACITY}) GROUP BY 1, 2")

COURSE_ENROLLMENT_TREND_SQL = (
    "WITH y AS (SELECT course, CAST(right(semester, 4) AS INTEGER) AS year, "
    "CAST(sum(total_enrolled) AS BIGINT) AS total_enrolled "
    f"FROM ({_TOTALS}) WHERE regexp_full_match(right(semester, 4), '[0-9]{{4}}') GROUP BY 1, 2) "
    "SELECT a.course, a.year, a.total_enrolled, b.total_enrolled AS previous_total, "
    "a.total_enrolled - b.total_enrolled AS change FROM y a "
    "LEFT JOIN y b ON a.course = b.course AND b.year = a.year - 1")

# A year starts a run if the year before is missing; the run ends before the next gap.
COURSE_OFFERING_RUNS_SQL = (
    f"WITH y AS (SELECT course, year FROM ({COURSE_ENROLLMENT_TREND_SQL})), "
    "firsts AS (SELECT course, year FROM y ANTI JOIN y b ON b.course = y.course AND b.year = y.year - 1), "
    "lasts AS (SELECT course, year FROM y ANTI JOIN y b ON b.course = y.course AND b.year = y.year + 1) "
    "SELECT *, last_year - first_year + 1 AS years FROM ("
    "SELECT f.course, f.year AS first_year, min(l.year) AS last_year "
    "FROM firsts f JOIN lasts l ON l.course = f.course AND l.year >= f.year GROUP BY ALL)")

DEPARTMENT_ROOM_RANK_SQL = (
    "SELECT semester, department, room_count, "
    "CAST(dense_rank() OVER (PARTITION BY semester ORDER BY room_count) AS INTEGER) AS room_rank "
    f"FROM ({_DEPT_ROOMS})")

DAY_PATTERN_FREQUENCY_SQL = (
    f"SELECT semester, day_code, CAST(count(*) AS BIGINT) AS sections FROM ("
    f"SELECT semester, {q.day_code('days')} AS day_code FROM class_sections "
    f"WHERE {q.located('location')} AND {q.scheduled('days')}) "
    "WHERE day_code IS NOT NULL AND semester IS NOT NULL GROUP BY 1, 2")

ROOM_SHARING_SQL = (
    "SELECT semester, room, CAST(count(DISTINCT department) AS BIGINT) AS departments "
    f"FROM ({_DEPT_INPUT}) GROUP BY 1, 2 HAVING count(DISTINCT department) >= 2")

DEPARTMENTS_PER_BUILDING_SQL = (
    "SELECT semester, building, CAST(count(DISTINCT department) AS BIGINT) AS departments FROM ("
    f"SELECT {q.compact('semester')} AS semester, {q.compact('department')} AS department, "
    f"{q.building('location')} AS building FROM department_sections WHERE {q.dept_located('location')}) "
    "WHERE semester IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2")

BUILDING_DAYS_DISTRIBUTION_SQL = (
    "SELECT semester, day_count, CAST(count(*) AS BIGINT) AS buildings "
    f"FROM ({q.building_days(q.TYPED_SECTIONS)}) GROUP BY 1, 2")

SEMESTER_SUMMARY_SQL = (
    "SELECT semester, CAST(count(*) AS BIGINT) AS sections, "
    "CAST(count(DISTINCT course) AS BIGINT) AS courses, "
    "CAST(count(DISTINCT building) AS BIGINT) AS buildings, "
    "CAST(coalesce(sum(enrolled), 0) AS BIGINT) AS total_enrolled, "
    "CAST(coalesce(sum(capacity), 0) AS BIGINT) AS total_capacity FROM ("
    f"SELECT {q.compact('semester')} AS semester, {q.compact('course')} AS course, "
    f"{q.building('location')} AS building, enrolled, capacity FROM ({q.TYPED_SECTIONS}) "
    f"WHERE {q.located('location')} AND semester IS NOT NULL) GROUP BY 1")

BUSIEST_ROOMS_SQL = (
    "SELECT semester, CAST(rk AS INTEGER) AS rank, room, meetings FROM ("
    "SELECT *, row_number() OVER (PARTITION BY semester ORDER BY meetings DESC, room) AS rk FROM ("
    f"SELECT semester, {q.strip('location')} AS room, CAST(count(*) AS BIGINT) AS meetings "
    f"FROM ({q.meetings('SELECT * FROM class_sections')}) "
    f"WHERE semester IS NOT NULL AND {q.strip('location')} <> '' GROUP BY 1, 2)) WHERE rk <= {TOP_ROOMS}")

COURSE_BUILDING_SPREAD_SQL = (
    "SELECT semester, course, buildings FROM (SELECT *, max(buildings) OVER (PARTITION BY semester) AS best "
    "FROM (SELECT semester, course, CAST(count(DISTINCT building) AS BIGINT) AS buildings FROM ("
    f"SELECT {q.compact('semester')} AS semester, {q.compact('course')} AS course, "
    f"{q.building('location')} AS building FROM class_sections WHERE {q.located('location')}) "
    "WHERE semester IS NOT NULL AND course IS NOT NULL AND building IS NOT NULL GROUP BY 1, 2)) "
    "WHERE buildings = best")

BUILDING_CAPACITY_RANKING_SQL = (
    "SELECT semester, CAST(rk AS INTEGER) AS rank, building, total_capacity FROM ("
    "SELECT *, row_number() OVER (PARTITION BY semester ORDER BY total_capacity DESC, building) AS rk "
    f"FROM ({_CAPACITY})) WHERE rk <= {TOP_BUILDINGS}")

WEEKDAY_SHARE_SQL = (
    "SELECT semester, day, meetings, CAST(meetings AS DOUBLE) / sum(meetings) OVER (PARTITION BY semester) "
    f"AS share FROM ({_WEEKDAYS})")

CROSS_FEED_ROOM_GAP_SQL = (
    f"SELECT DISTINCT semester, room FROM (SELECT {q.compact('semester')} AS semester, "
    f"{q.strip('location')} AS room FROM department_sections WHERE {q.dept_located('location')}) d "
    "WHERE semester IS NOT NULL AND room <> '' AND NOT EXISTS ("
    f"SELECT 1 FROM class_sections c WHERE {q.located('c.location')} "
    f"AND {q.compact('c.semester')} = d.semester AND {q.strip('c.location')} = d.room)")

INSTRUCTOR_LOAD_SQL = (
    "SELECT semester, instructor, CAST(count(DISTINCT row_id) AS BIGINT) AS sections, "
    "CAST(count(DISTINCT course) AS BIGINT) AS courses, CAST(count(DISTINCT room) AS BIGINT) AS rooms FROM ("
    f"SELECT {q.compact('semester')} AS semester, {q.strip('instructor')} AS instructor, row_id, "
    f"nullif({q.compact('course_code')}, '') AS course, "
    f"CASE WHEN {q.dept_located('location')} THEN nullif({q.strip('location')}, '') END AS room "
    "FROM department_sections) WHERE semester IS NOT NULL AND instructor <> '' GROUP BY 1, 2")
