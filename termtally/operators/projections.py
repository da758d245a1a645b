"""Column derivations: compacted keys, buildings, rooms, counts and meetings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.days import day_code, meeting_days
from termtally.functions.rules import is_located, is_scheduled
from termtally.functions.text import building_of, compacted, count_of, room_of


def compact_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each named column with its whitespace-free form, so keys that
    differ only in spacing group together."""
    return df.withColumns({c: compacted(c) for c in columns})


def with_building(df: DataFrame, location: str = "location",
                  out: str = "building") -> DataFrame:
    """Add the building code: the location up to its first whitespace."""
    return df.withColumn(out, building_of(location))


def with_room(df: DataFrame, location: str = "location", out: str = "room") -> DataFrame:
    """Add the room: the location stripped of controls at both ends."""
    return df.withColumn(out, room_of(location))


def typed_measures(df: DataFrame, columns: Iterable[str] = ("enrolled", "capacity")) -> DataFrame:
    """Convert count columns from text to int; a bad value becomes null."""
    return df.withColumns({c: count_of(c) for c in columns})


def normalize_days(df: DataFrame, days: str = "days", out: str = "day_code") -> DataFrame:
    """Add the day code: one character per weekly meeting."""
    return df.withColumn(out, day_code(days))


def explode_meetings(df: DataFrame, code: str = "day_code", out: str = "day") -> DataFrame:
    """One row per character of the day code.  Repeated characters repeat the
    row, an empty code gives no row, and a null code gives no row."""
    return (df.withColumn(out, F.explode(meeting_days(code)))
              .drop(code))


def meetings(sections: DataFrame, keep: Iterable[str] = ("semester", "location")) -> DataFrame:
    """Weekly meetings of located and scheduled sections.

    Filters, the day-code rewrite and the explode fuse into one stage before
    any shuffle; only ``keep`` columns and ``day`` are carried on.
    """
    keep = list(keep)
    rows = (sections.where(is_located("location") & is_scheduled("days"))
                    .select(*keep, day_code("days").alias("day_code")))
    return explode_meetings(rows)
