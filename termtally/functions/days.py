"""Meeting-pattern rules: day codes and the order of weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtally.functions.text import strip_controls

# The week in report order: Monday to Sunday, with R for Thursday and U for Sunday.
WEEK = "MTWRFSU"


def day_code(days: Column | str = "days") -> Column:
    """Rewrite a meeting pattern as one character per meeting day.

    The first matching rule wins:

    1. holds 'h' or 'H' (a Thursday spelled TH): drop the last two characters,
       append 'R', strip; null when shorter than two characters;
    2. holds '-' (a range such as M-F): the run of WEEK from the first to the
       third character; '' when the end is just before the start; null when
       shorter than three characters, the start is not a weekday, or the end
       lies further before the start;
    3. anything else: the pattern stripped.
    """
    d = F.col(days) if isinstance(days, str) else days
    n = F.length(d)
    week = F.lit(WEEK)
    start = F.instr(week, F.substring(d, 1, 1)) - 1
    end = F.instr(week, F.substring(d, 3, 1)) - 1
    thursday = F.when(n >= 2, strip_controls(F.concat(d.substr(F.lit(1), n - 2), F.lit("R"))))
    ranged = F.when((n >= 3) & (start >= 0) & (end >= start - 1),
                    week.substr(start + 1, end - start + 1))
    return (F.when(d.contains("h") | d.contains("H"), thursday)
             .when(d.contains("-"), ranged)
             .otherwise(strip_controls(d)))


def meeting_days(code: Column | str) -> Column:
    """Array of the characters of a day code, one per meeting ('' gives [])."""
    c = F.col(code) if isinstance(code, str) else code
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)


def day_set(days: Column | str = "days") -> Column:
    """Sorted array of the distinct days of a meeting pattern; null for a
    pattern without a day code."""
    return F.array_sort(F.array_distinct(meeting_days(day_code(days))))


def week_position(day: Column | str) -> Column:
    """Sort key of a day: its 1-based place in WEEK, 8 for other characters."""
    d = F.col(day) if isinstance(day, str) else day
    pos = F.instr(F.lit(WEEK), d)
    return F.when(pos > 0, pos).otherwise(F.lit(len(WEEK) + 1))
