"""Data-quality jobs over the raw exports: quarantine of wrong-width lines,
per-file profiles, re-sent lines and late records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.rules import is_located, is_scheduled
from termtally.functions.text import building_of, compacted, count_of, field, split_fields
from termtally.plans import duckdb_rules as q
from termtally.session import ensure_checkpoint_dir, new_work_dir
from termtally.sources import exports, tables

LATE_AFTER_SECONDS = 120 * 86400
SECONDS_PER_DAY = 86400


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong-width lines of both exports, with their field counts."""
    return (exports.malformed_lines(tables.class_lines(spark, data_dir),
                                    exports.CLASS_WIDTH, exports.CLASS)
            .unionByName(exports.malformed_lines(tables.department_lines(spark, data_dir),
                                                 exports.DEPARTMENT_WIDTH, exports.DEPARTMENT)))


def malformed_line_quarantine(spark: SparkSession, data_dir: str,
                              out: str | None = None) -> DataFrame:
    """Write every wrong-width export line to a quarantine table and return
    the table as written."""
    out = out or new_work_dir(spark, "quarantine")
    malformed_lines(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def class_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: all lines, well-formed lines, and how many of those
    fail the location, meeting-pattern and count rules."""
    lines = tables.class_lines(spark, data_dir)
    fields = split_fields("line")
    f = F.col("_f")
    well = F.size(f) == exports.CLASS_WIDTH
    location = field(f, exports.CLASS_FIELDS["location"])
    days = field(f, exports.CLASS_FIELDS["days"])
    enrolled = count_of(field(f, exports.CLASS_FIELDS["enrolled"]))
    capacity = count_of(field(f, exports.CLASS_FIELDS["capacity"]))

    def n(cond):
        return F.count_if(well & cond)

    return (lines.select("source_file", fields.alias("_f"))
                 .groupBy("source_file")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(well).alias("well_formed"),
                      n(~is_located(location)).alias("unlocated"),
                      n(~is_scheduled(days)).alias("unscheduled"),
                      n(enrolled.isNull()).alias("bad_enrolled"),
                      n(capacity.isNull()).alias("bad_capacity")))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts sent under two or more distinct line ids.

    Three hash aggregations, each with a map-side partial step: per
    (line, file, line_id) to collapse twice-loaded copies, per (line, file),
    then per line.  A very common text (an empty line, a header) is spread
    over many tasks by the first two keys, and distinct counts need no row
    expansion because a line id belongs to one file.
    """
    lines = tables.class_lines(spark, data_dir)
    per_id = (lines.groupBy("line", "source_file", "line_id")
                   .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last")))
    per_file = (per_id.groupBy("line", "source_file")
                      .agg(F.count(F.lit(1)).alias("_ids"), F.min("_first").alias("_first"),
                           F.max("_last").alias("_last")))
    return (per_file.groupBy("line")
                    .agg(F.sum("_ids").alias("copies"), F.count(F.lit(1)).alias("files"),
                         F.min("_first").alias("first_received"),
                         F.max("_last").alias("last_received"))
                    .where(F.col("copies") >= 2))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class records received more than 120 days after the first record of
    their semester, with how many whole days late they are."""
    records = exports.class_records(tables.class_lines(spark, data_dir),
                                    keep=("line_id", "received_at"))
    # Both the per-semester first arrival and the filter read the records:
    # checkpoint the three narrow columns once so the raw lines are parsed
    # once.  The per-semester table is small and joins back by broadcast,
    # so a semester holding a large share of the lines is never gathered
    # into one task.
    ensure_checkpoint_dir(spark)
    rows = records.select("line_id", "semester", "received_at").checkpoint()
    first = rows.groupBy("semester").agg(F.min("received_at").alias("_first"))
    gap = F.unix_micros("received_at") - F.unix_micros("_first")
    return (rows.join(first, "semester")
                .where(gap > F.lit(LATE_AFTER_SECONDS * 1_000_000))
                .select("line_id", "semester", "received_at",
                        F.floor(gap / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int").alias("days_late")))


def semester_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw semester texts that compact to the same semester key, with the
    number of class sections under each key."""
    rows = (tables.class_sections(spark, data_dir)
            .where(F.col("semester").isNotNull())
            .select(compacted("semester").alias("semester_key"), "semester"))
    return (rows.groupBy("semester_key")
                .agg(F.sort_array(F.collect_set("semester")).alias("spellings"),
                     F.count(F.lit(1)).alias("sections"))
                .where(F.size("spellings") >= 2)
                .select("semester_key", F.size("spellings").cast("long").alias("spelling_count"),
                        "sections"))


def building_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building codes of located class and desk sections that differ from
    another only in letter case; the reports count them as separate buildings."""
    located = is_located("location")
    codes = reduce(DataFrame.unionByName, [
        table(spark, data_dir).where(located).select(building_of("location").alias("building"))
        for table in (tables.class_sections, tables.desk_sections)])
    counted = (codes.groupBy("building").agg(F.count(F.lit(1)).alias("sections"))
               .select("building", F.lower("building").alias("lower_code"), "sections"))
    return (counted.withColumn("_codes", F.count(F.lit(1)).over(Window.partitionBy("lower_code")))
            .where(F.col("_codes") > 1).drop("_codes"))


_CLASS_FIELDS = f"(SELECT *, {q.fields('line')} AS f FROM class_lines)"

MALFORMED_LINE_QUARANTINE_SQL = (
    f"SELECT 'class' AS feed, line_id, source_file, {q.field_count('line')} AS field_count, line "
    f"FROM class_lines WHERE {q.field_count('line')} <> 9 UNION ALL "
    f"SELECT 'department' AS feed, line_id, source_file, {q.field_count('line')} AS field_count, line "
    f"FROM department_lines WHERE {q.field_count('line')} <> 11")

CLASS_FEED_PROFILE_SQL = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE len(f) = 9) AS BIGINT) AS well_formed, "
    f"CAST(count(*) FILTER (WHERE len(f) = 9 AND NOT {q.located('f[3]')}) AS BIGINT) AS unlocated, "
    f"CAST(count(*) FILTER (WHERE len(f) = 9 AND NOT {q.scheduled('f[4]')}) AS BIGINT) AS unscheduled, "
    f"CAST(count(*) FILTER (WHERE len(f) = 9 AND {q.count('f[8]')} IS NULL) AS BIGINT) AS bad_enrolled, "
    f"CAST(count(*) FILTER (WHERE len(f) = 9 AND {q.count('f[9]')} IS NULL) AS BIGINT) AS bad_capacity "
    f"FROM {_CLASS_FIELDS} GROUP BY source_file")

DUPLICATE_LINE_REPORT_SQL = (
    "SELECT line, CAST(count(DISTINCT line_id) AS BIGINT) AS copies, "
    "CAST(count(DISTINCT source_file) AS BIGINT) AS files, "
    "timezone('UTC', min(received_at)) AS first_received, "
    "timezone('UTC', max(received_at)) AS last_received "
    "FROM class_lines GROUP BY line HAVING count(DISTINCT line_id) >= 2")

LATE_CORRECTIONS_SQL = (
    "SELECT line_id, semester, timezone('UTC', received_at) AS received_at, "
    "CAST(floor((epoch_us(received_at) - epoch_us(first)) / "
    f"{SECONDS_PER_DAY * 1_000_000}) AS INTEGER) AS days_late FROM ("
    "SELECT *, min(received_at) OVER (PARTITION BY semester) AS first FROM ("
    f"{q.class_records(extra=', received_at')})) "
    f"WHERE epoch_us(received_at) - epoch_us(first) > {LATE_AFTER_SECONDS * 1_000_000}")

SEMESTER_SPELLING_VARIANTS_SQL = (
    "SELECT semester_key, CAST(count(DISTINCT semester) AS BIGINT) AS spelling_count, "
    "CAST(count(*) AS BIGINT) AS sections FROM ("
    f"SELECT {q.compact('semester')} AS semester_key, semester FROM class_sections "
    "WHERE semester IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT semester) >= 2")

BUILDING_CODE_COLLISIONS_SQL = (
    "SELECT building, lower_code, sections FROM (SELECT *, count(*) OVER (PARTITION BY lower_code) AS codes FROM ("
    "SELECT building, lower(building) AS lower_code, CAST(count(*) AS BIGINT) AS sections FROM ("
    f"SELECT {q.building('location')} AS building FROM (SELECT location FROM class_sections UNION ALL "
    f"SELECT location FROM desk_sections) WHERE {q.located('location')}) GROUP BY 1)) WHERE codes > 1")
