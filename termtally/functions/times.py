"""Calendar rules for arrival times, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(instant: Column | str) -> Column:
    """First day of the UTC calendar month that holds an instant."""
    days = F.floor(F.unix_seconds(F.col(instant) if isinstance(instant, str) else instant) / 86400)
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")
