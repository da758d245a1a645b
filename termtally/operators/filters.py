"""Row filters of the reports: real locations and usable meeting patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termtally.functions.rules import is_dept_located, is_located, is_scheduled


def located_sections(df: DataFrame, location: str = "location") -> DataFrame:
    """Drop class rows whose location is arranged ('arr...') or unknown."""
    return df.where(is_located(location))


def located_department_rows(df: DataFrame, location: str = "location") -> DataFrame:
    """Drop department rows whose location holds 'arr' anywhere or is unknown."""
    return df.where(is_dept_located(location))


def scheduled_sections(df: DataFrame, days: str = "days") -> DataFrame:
    """Drop rows whose meeting pattern is unknown ('unk...') or arranged ('arr')."""
    return df.where(is_scheduled(days))
