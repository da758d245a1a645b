"""When rooms are in use, and who claims them at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.days import day_set
from termtally.functions.text import compacted, minute_of_day, room_name
from termtally.operators.filters import located_sections, scheduled_sections
from termtally.operators.intervals import open_spans, overlap_bucket, time_buckets
from termtally.plans import duckdb_rules as q
from termtally.plans.report_jobs import save_table
from termtally.session import new_work_dir
from termtally.sources import exports, tables

#: Minutes per time bucket when overlaps are joined; most sections touch one or two.
BUCKET_MINUTES = 120


def placed_sections(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Where and when each section meets: ``keep``, compacted semester, room,
    days (sorted and distinct, null without a day code), start and end minute.

    Drops rows without a real location, a usable meeting pattern, a room
    number (a location of one word) or two times of day in order.
    """
    return (scheduled_sections(located_sections(rows))
            .select(*keep, compacted("semester").alias("semester"), room_name("location").alias("room"),
                    day_set("days").alias("days"), minute_of_day("start_time").alias("start_minute"),
                    minute_of_day("end_time").alias("end_minute"))
            .where(F.contains("room", F.lit(" ")) & (F.col("end_minute") > F.col("start_minute"))))


def room_slots(lines: DataFrame) -> DataFrame:
    """Sections per semester, room, set of days and pair of times, from class
    export lines.  Equal lines count once; they are told apart by their digest,
    a quarter of a line's size, so that little text is shuffled."""
    sections = placed_sections(exports.class_meeting_records(lines, ("line",)), ("line",))
    return (sections.withColumn("line", F.unhex(F.md5("line")))
            .groupBy("semester", "room", "days", "start_minute", "end_minute")
            .agg(F.count_distinct("line").alias("sections")))


def room_use(slots: DataFrame) -> DataFrame:
    """Sections, weekly minutes in use and weekly minutes with two sections or
    more, per semester and room that is in use at all."""
    counts = slots.groupBy("semester", "room").agg(F.sum("sections").alias("sections"))
    length = F.col("end_minute") - F.col("start_minute")
    minutes = (open_spans(slots.withColumn("day", F.explode("days")), ["semester", "room", "day"],
                          "start_minute", "end_minute", "sections")
               .groupBy("semester", "room")
               .agg(F.sum(length).cast("long").alias("used_minutes"),
                    F.sum(F.when(F.col("open") > 1, length).otherwise(0)).cast("long").alias("clash_minutes")))
    return (counts.join(minutes, ["semester", "room"])
            .select("semester", "room", "sections", "used_minutes", "clash_minutes"))


def room_use_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole job from ``class_lines`` to the weekly use of each room.

    Saves the slots as ``first_level.parquet`` and the report as
    ``report.parquet`` below ``out``; fails if either exists.
    """
    out = out or new_work_dir(spark, "room_use_report")
    slots = save_table(spark, room_slots(tables.class_lines(spark, data_dir)), f"{out}/first_level.parquet")
    return save_table(spark, room_use(slots), f"{out}/report.parquet")


def time_clashes(sections: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of a row of ``sections`` and one of ``others`` that claim a room at
    overlapping times; both come from :func:`placed_sections`.

    A pair with the same days and start is one section listed twice, not a
    clash.  Rows meet by semester, room, day and time bucket.  A pair is taken
    only on its first common day, in the bucket where the later one starts, so
    each comes once without a search for repeats.
    """
    width, keys = BUCKET_MINUTES, ["semester", "room", "day", "bucket"]

    def dealt(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("day", F.explode("days"))
                .withColumn("bucket", F.explode(time_buckets("start_minute", "end_minute", width))))

    times = ["days", "start_minute", "end_minute"]
    a = dealt(sections)
    b = dealt(others).withColumnsRenamed({c: f"other_{c}" for c in times})
    days, other_days = F.col("days"), F.col("other_days")
    start, other_start = F.col("start_minute"), F.col("other_start_minute")
    return (a.join(b, keys)
            .where((start < F.col("other_end_minute")) & (other_start < F.col("end_minute"))
                   & (F.col("bucket") == overlap_bucket(start, other_start, width))
                   & (F.col("day") == F.array_min(F.array_intersect(days, other_days)))
                   & ((days != other_days) | (start != other_start)))
            .drop("day", "bucket", *times, *[f"other_{c}" for c in times]))


def cross_feed_time_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of the class and the department schedule that claim one room at
    overlapping times."""
    classes = placed_sections(tables.class_sections(spark, data_dir), ["section_id", "course"])
    departments = placed_sections(tables.department_sections(spark, data_dir), ["row_id", "course_code"])
    return (time_clashes(classes.distinct(), departments.distinct())
            .select("section_id", "row_id", "semester", "room", "course", "course_code"))


_CLASS_MEETINGS = q.meeting_records("SELECT DISTINCT line FROM class_lines", 9, [2, 3, 4, 5, 6], "line")

# Counts sections minute by minute.
ROOM_USE_REPORT_SQL = (
    f"WITH placed AS ({q.placed_sections(_CLASS_MEETINGS, 'line')}), "
    "minutes AS (SELECT semester, room, day, minute, count(*) AS open FROM ("
    "SELECT semester, room, day, unnest(range(start_minute, end_minute)) AS minute "
    "FROM (SELECT *, unnest(days) AS day FROM placed)) GROUP BY ALL) "
    "SELECT semester, room, sections, used_minutes, clash_minutes "
    "FROM (SELECT semester, room, count(*) AS sections FROM placed GROUP BY ALL) "
    "JOIN (SELECT semester, room, count(*) AS used_minutes, count(*) FILTER (WHERE open > 1) AS clash_minutes "
    "FROM minutes GROUP BY ALL) USING (semester, room)")

CROSS_FEED_TIME_CLASHES_SQL = (
    f"SELECT section_id, row_id, c.semester, c.room, course, course_code "
    f"FROM (SELECT DISTINCT * FROM ({q.placed_sections('SELECT * FROM class_sections', 'section_id, course')})) c "
    f"JOIN (SELECT DISTINCT * FROM ({q.placed_sections('SELECT * FROM department_sections', 'row_id, course_code')})) d "
    "ON c.semester = d.semester AND c.room = d.room AND list_has_any(c.days, d.days) "
    "AND c.start_minute < d.end_minute AND d.start_minute < c.end_minute "
    "AND (c.days <> d.days OR c.start_minute <> d.start_minute)")
