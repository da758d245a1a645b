"""First-level aggregates per (semester, entity) and per-semester counts.

All of them are hash aggregations with a map-side partial step, so a hot key
(one building holding a tenth of all lines, a very popular course title) is
collapsed to one partial row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.days import week_position


def _not_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def course_enrollment(rows: DataFrame) -> DataFrame:
    """(semester, course, total_enrolled): enrollment summed per course title.

    Expects compacted ``semester`` / ``course`` and int ``enrolled``; rows with
    a null in any of them are dropped.  Repeated rows count each time.
    """
    return (rows.where(_not_null("semester", "course", "enrolled"))
                .groupBy("semester", "course")
                .agg(F.sum(F.col("enrolled").cast("long")).alias("total_enrolled")))


def week_ordered(days: Column) -> Column:
    """Sort an array of day characters in week order, others after them by
    code point."""
    def compare(x: Column, y: Column) -> Column:
        px, py = week_position(x), week_position(y)
        return (F.when(px < py, -1).when(px > py, 1)
                 .when(x < y, -1).when(x > y, 1).otherwise(0))
    return F.array_sort(days, compare)


def building_days(meetings: DataFrame) -> DataFrame:
    """(semester, building, day_set, day_count): distinct meeting days of each
    building.  The per-group set holds at most the distinct day characters."""
    return (meetings.where(_not_null("semester"))
                    .groupBy("semester", "building")
                    .agg(F.collect_set("day").alias("_days"))
                    .select("semester", "building",
                            week_ordered(F.col("_days")).alias("day_set"),
                            F.size("_days").cast("long").alias("day_count")))


def department_rooms(rows: DataFrame) -> DataFrame:
    """(semester, department, room_set, room_count): distinct rooms of each
    department, sorted by code point.  Empty rooms are dropped."""
    return (rows.where(_not_null("semester", "department", "room") & (F.col("room") != ""))
                .groupBy("semester", "department")
                .agg(F.sort_array(F.collect_set("room")).alias("room_set"))
                .withColumn("room_count", F.size("room_set").cast("long")))


def department_room_counts(rows: DataFrame) -> DataFrame:
    """(semester, department, room_count) without materialising the room sets.

    ``count_distinct`` is planned as an aggregate on (semester, department,
    room) first, so one department with very many rooms is spread over many
    tasks before the final count.
    """
    return (rows.where(_not_null("semester", "department", "room") & (F.col("room") != ""))
                .groupBy("semester", "department")
                .agg(F.count_distinct("room").alias("room_count")))


def building_capacity(rows: DataFrame) -> DataFrame:
    """(semester, building, total_capacity): seats summed over sections."""
    return (rows.where(_not_null("semester", "building", "capacity"))
                .groupBy("semester", "building")
                .agg(F.sum(F.col("capacity").cast("long")).alias("total_capacity")))


def weekday_meetings(meetings: DataFrame) -> DataFrame:
    """(semester, day, meetings): meetings per weekday, repeats counted."""
    return (meetings.where(_not_null("semester"))
                    .groupBy("semester", "day")
                    .agg(F.count(F.lit(1)).alias("meetings")))


def count_in_band(df: DataFrame, by: str, measure: str, low: int = 100,
                  high: int = 150, out: str = "building_count") -> DataFrame:
    """Per group, how many rows have ``low < measure < high`` (both limits
    exclusive).  Groups with none are kept with 0."""
    m = F.col(measure)
    return (df.groupBy(by)
              .agg(F.count_if((m > low) & (m < high)).alias(out)))


def list_per_group(df: DataFrame, by: str, entry: Column, order: list[Column],
                   sep: str = "|", trailing: bool = False, out: str = "entries") -> DataFrame:
    """Join each group's entries into one string, in ``order``.

    Meant for the selected rows of a report (a few per group): the entries
    of one group are gathered into one row.
    """
    keyed = df.select(by, F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                   entry.alias("_e")).alias("_x"))
    grouped = keyed.groupBy(by).agg(F.sort_array(F.collect_list("_x")).alias("_xs"))
    joined = F.array_join(F.transform("_xs", lambda x: x["_e"]), sep)
    if trailing:
        joined = F.concat(joined, F.lit(sep))
    return grouped.select(by, joined.alias(out))
