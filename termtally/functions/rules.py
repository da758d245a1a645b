"""Row predicates that decide which schedule rows a report may use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location values that mean "no real room", compared in lower case.
UNKNOWN_LOCATIONS = ("unknwn", "unknown")


def _lower(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def is_located(location: Column | str = "location") -> Column:
    """A class location is real unless it starts with 'arr' or is exactly
    'unknwn' / 'unknown', ignoring case and without trimming.  Null is not."""
    low = _lower(location)
    return low.isNotNull() & ~low.startswith("arr") & ~low.isin(*UNKNOWN_LOCATIONS)


def is_dept_located(location: Column | str = "location") -> Column:
    """The department feed's rule: no 'arr' anywhere, and not unknown.

    Broader than :func:`is_located`: 'CARR 2' and 'Harrim 4' fail here.
    """
    low = _lower(location)
    return low.isNotNull() & ~low.contains("arr") & ~low.isin(*UNKNOWN_LOCATIONS)


def is_scheduled(days: Column | str = "days") -> Column:
    """A meeting pattern is usable unless it starts with 'unk' or is exactly
    'arr', ignoring case and without trimming.  Null is not usable."""
    low = _lower(days)
    return low.isNotNull() & ~low.startswith("unk") & (low != "arr")
