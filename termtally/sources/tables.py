"""Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``class_lines``, ``department_lines`` (raw export lines), ``class_sections``,
``department_sections`` (records already split into fields) and
``saved_aggregates`` (first-level aggregate lines left by earlier runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLASS_LINES = "class_lines"
DEPARTMENT_LINES = "department_lines"
CLASS_SECTIONS = "class_sections"
DEPARTMENT_SECTIONS = "department_sections"
SAVED_AGGREGATES = "saved_aggregates"
DESK_SECTIONS = "desk_sections"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazily scan one table; Catalyst prunes columns and pushes filters
    into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, table))


def class_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLASS_SECTIONS)


def department_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTMENT_SECTIONS)


def class_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLASS_LINES)


def department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTMENT_LINES)


def saved_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAVED_AGGREGATES)


def desk_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DESK_SECTIONS)
