"""Text rules of the schedule exports, as JVM-side column expressions.

Every function returns a ``Column`` built from Spark built-ins, so the rules
run inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what the exports' "strip" removes from both
# ends of a value (spaces, tabs, carriage returns and the other controls).
ASCII_CONTROLS_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The six whitespace characters removed by "compacting" and that end a
# building code: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"

# A run of those six characters.
_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# A building code: the leading run of characters other than those six.
_BUILDING_PATTERN = r"^[^ \t\n\x0B\f\r]*"

# A count: optional sign, then one or more ASCII digits, nothing else.
_COUNT_PATTERN = r"^[+-]?[0-9]+\z"

# A time of day: hours 00 to 23 and minutes 00 to 59, nothing else.
_TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (null stays null)."""
    return F.btrim(_col(c), F.lit(ASCII_CONTROLS_AND_SPACE))


def compacted(c: Column | str) -> Column:
    """Delete every space, tab, LF, VT, FF and CR anywhere in the value.

    Other characters, the non-breaking space included, are kept, as is case.
    """
    return F.regexp_replace(_col(c), _WHITESPACE_RUN, "")


def building_of(location: Column | str) -> Column:
    """The longest prefix of a location holding none of the six whitespace
    characters: ``'KRL 538'`` gives ``'KRL'``, ``' KRL 5'`` gives ``''``."""
    return F.regexp_extract(_col(location), _BUILDING_PATTERN, 0)


def room_of(location: Column | str) -> Column:
    """A room: the whole location with controls stripped at both ends."""
    return strip_controls(location)


def room_name(location: Column | str) -> Column:
    """A location with each run of whitespace as one space and none at the
    ends, so ``'KRL  538'`` and ``' KRL 538'`` are one room."""
    return F.btrim(F.regexp_replace(_col(location), _WHITESPACE_RUN, " "), F.lit(" "))


def minute_of_day(time: Column | str) -> Column:
    """Minutes since midnight of a time written as four digits (``'0930'``),
    or null for anything else."""
    t = _col(time)
    minutes = F.substring(t, 1, 2).try_cast("int") * 60 + F.substring(t, 3, 2).try_cast("int")
    return F.when(t.rlike(_TIME_PATTERN), minutes)


def count_of(c: Column | str) -> Column:
    """Convert a count written as text into an int, or null.

    The stripped text must be an optional sign followed by ASCII digits and
    fit in a signed 32-bit integer; ``'12.0'``, ``'n/a'`` and ``''`` are null.
    """
    stripped = strip_controls(c)
    return F.when(stripped.rlike(_COUNT_PATTERN), stripped.try_cast("int"))


def _without_trailing_commas(line: Column | str) -> Column:
    # Only commas at the very end go: a line ending in ",,\r" keeps them.
    return F.rtrim(_col(line), F.lit(","))


def split_fields(line: Column | str) -> Column:
    """The fields of an export line: trailing commas removed, then split at
    every comma.  Quotes are not special and an empty line has one field."""
    return F.split(_without_trailing_commas(line), ",", -1)


def field_count(line: Column | str) -> Column:
    """Number of fields of an export line, as int."""
    return F.size(split_fields(line)).cast("int")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of an array from :func:`split_fields`."""
    return F.get(fields, index)
