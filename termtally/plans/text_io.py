"""Jobs over the text layouts: load saved aggregates, save course totals and
save the busiest-weekdays report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import reports
from termtally.session import new_work_dir
from termtally.sources import aggregate_text as text
from termtally.sources import tables


def read_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved first-level lines of all layouts as (semester, entity, value)."""
    return text.read_aggregate(tables.saved_aggregates(spark, data_dir))


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text output as a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_aggregate(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save course totals as ``semester_course<TAB>total`` lines; return them
    as read back.  An ambiguous line fails the job."""
    out = out or new_work_dir(spark, "course_totals")
    text.write_aggregate(reports.course_enrollment(spark, data_dir), out, text.COURSE_TOTALS)
    return read_back(spark, out)


def busiest_weekdays_lines(report: DataFrame) -> DataFrame:
    """``semester<TAB>day_meetings|...|`` per semester, days in rank order."""
    return text.report_lines(
        report, order=[F.col("rank")],
        entry=F.concat(F.col("day"), F.lit("_"), F.col("meetings").cast("string")),
        check=[F.col("day")], trailing=True)


def write_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the busiest-weekdays report, one line per semester in semester
    byte order; an existing path or an ambiguous value fails the job."""
    out = out or new_work_dir(spark, "busiest_weekdays_report")
    text.write_report_lines(busiest_weekdays_lines(reports.busiest_weekdays(spark, data_dir)), out)
    return read_back(spark, out)


READ_AGGREGATE_SQL = (
    "SELECT line_id, layout, semester, CASE WHEN layout = 'building_capacity' "
    "THEN left(key, length(key) - length(semester) - 1) ELSE substr(key, strpos(key, '_') + 1) END AS entity, "
    "value FROM (SELECT *, CASE WHEN layout = 'building_capacity' THEN regexp_extract(key, '([^/]*)$', 1) "
    "ELSE split_part(key, '_', 1) END AS semester FROM ("
    "SELECT line_id, layout, split_part(line, chr(9), 1) AS key, "
    "substr(line, strpos(line, chr(9)) + 1) AS value FROM saved_aggregates WHERE strpos(line, chr(9)) > 0) "
    "WHERE CASE WHEN layout = 'building_capacity' THEN contains(key, '/') ELSE contains(key, '_') END)")

WRITE_AGGREGATE_SQL = (
    "SELECT semester || '_' || course || chr(9) || CAST(total_enrolled AS VARCHAR) AS line "
    f"FROM ({reports.COURSE_ENROLLMENT_SQL})")

WRITE_REPORT_SQL = (
    "SELECT semester || chr(9) || string_agg(day || '_' || CAST(meetings AS VARCHAR) || '|', '' "
    f"ORDER BY rank) AS line FROM ({reports.BUSIEST_WEEKDAYS_SQL}) GROUP BY semester")

