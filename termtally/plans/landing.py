"""Land the raw exports into typed record tables, once per line.

A landing folder holds three Parquet tables, all append-only:

* ``records``     typed records, partitioned by ``source_file``;
* ``quarantine``  wrong-width lines with their field count, same partitioning;
* ``landed``      the export files whose records and quarantine rows are
                  complete, each with its number of distinct lines; appended
                  last in each run.

A run takes the export files that are new or have grown since ``landed`` listed
them, collapses repeated
copies of a line (rows sharing a ``line_id`` are identical and belong to one
file), and appends only the lines whose ``line_id`` is not already in the
target table for that file.  So a run that stopped after writing some rows
but before logging its files, or input that repeats lines already landed,
leaves every line exactly once after the next run, and nothing already
written is ever replaced or removed.  The lookup of landed ids reads only
the partitions of the files being landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from termtally.plans import duckdb_rules as q
from termtally.session import ensure_checkpoint_dir, new_work_dir
from termtally.sources import exports, tables

CLASS_RECORD_COLUMNS = ["line_id", "source_file", "received_at", "semester", "location",
                        "days", "course", "enrolled", "capacity"]
DEPARTMENT_RECORD_COLUMNS = ["line_id", "source_file", "received_at", "semester",
                             "department", "location"]


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None before its first write.  With a
    schema, partition values are read as declared (a file named like a
    number stays text)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def _append_new(spark: SparkSession, rows: DataFrame, files: DataFrame, path: str) -> None:
    """Append the rows whose (source_file, line_id) is not at ``path`` yet."""
    present = _read_or_none(spark, path, rows.schema)
    if present is not None:
        # The semi-join with the batch's file names lets Spark prune the
        # target to those files' partitions before the anti-join.
        ids = present.select("source_file", "line_id").join(files, "source_file", "left_semi")
        rows = rows.join(ids, ["source_file", "line_id"], "left_anti")
    rows.write.mode("append").partitionBy("source_file").parquet(path)


def land_export(spark: SparkSession, lines: DataFrame, target: str,
                parse: Callable[..., DataFrame], width: int, feed: str) -> DataFrame:
    """Land the export files of ``lines`` not yet landed under ``target`` and
    return the records table."""
    landed = _read_or_none(spark, f"{target}/landed", "source_file string, n_lines long")
    todo = lines
    if landed is not None:
        now = lines.groupBy("source_file").agg(F.count_distinct("line_id").alias("n_lines"))
        todo = lines.join(now.join(landed, ["source_file", "n_lines"], "left_anti"), "source_file", "left_semi")
    # Copies share line_id and file.  Range partitioning on (file, line_id)
    # both collapses them within a task and gives each task a contiguous run
    # of one or two files, so the partitioned write makes few files even
    # when one export file holds a large share of all lines.
    todo = (todo.repartitionByRange("source_file", "line_id")
                .dropDuplicates(["source_file", "line_id"]))
    # Records, quarantine and the file list all read the deduplicated lines:
    # checkpoint them once to the shared folder instead of scanning and
    # shuffling the export three times.
    ensure_checkpoint_dir(spark)
    todo = todo.checkpoint()
    files = todo.select("source_file").distinct()
    records = parse(todo, keep=("line_id", "source_file", "received_at"))
    _append_new(spark, records, files, f"{target}/records")
    _append_new(spark, exports.malformed_lines(todo, width, feed), files, f"{target}/quarantine")
    todo.groupBy("source_file").agg(F.count("*").alias("n_lines")).write.mode("append").parquet(f"{target}/landed")
    return spark.read.schema(records.schema).parquet(f"{target}/records")


def land_class_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    records = land_export(spark, lines, target, exports.class_records,
                          exports.CLASS_WIDTH, exports.CLASS)
    return records.select(*CLASS_RECORD_COLUMNS)


def land_department_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    records = land_export(spark, lines, target, exports.department_records,
                          exports.DEPARTMENT_WIDTH, exports.DEPARTMENT)
    return records.select(*DEPARTMENT_RECORD_COLUMNS)


def land_class_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land ``class_lines`` into a typed records table (see module notes)."""
    target = target or new_work_dir(spark, "class_landing")
    return land_class_lines(spark, tables.class_lines(spark, data_dir), target)


def land_department_export(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Land ``department_lines`` into a records table (see module notes)."""
    target = target or new_work_dir(spark, "department_landing")
    return land_department_lines(spark, tables.department_lines(spark, data_dir), target)


LAND_CLASS_EXPORT_SQL = (
    "SELECT DISTINCT line_id, source_file, timezone('UTC', received_at) AS received_at, "
    "semester, location, days, course, "
    f"enrolled, capacity FROM ({q.class_records(extra=', source_file, received_at')})")
LAND_DEPARTMENT_EXPORT_SQL = (
    "SELECT DISTINCT line_id, source_file, timezone('UTC', received_at) AS received_at, "
    "semester, department, location "
    f"FROM ({q.department_records(extra=', source_file, received_at')})")
