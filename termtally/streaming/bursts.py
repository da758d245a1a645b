"""Bursts in which the lines of a semester were uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import compacted
from termtally.plans import duckdb_rules as q
from termtally.session import new_work_dir
from termtally.sources import exports, tables
from termtally.streaming import sink
from termtally.streaming.jobs import line_stream, table_glob

#: Lines further apart than this belong to different bursts.
GAP_SECONDS = 86400
# Merges the sessions of a task before the shuffle, so a semester with many lines sends few rows.
_MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def stream_upload_bursts(spark: SparkSession, source_dir: str, file_glob: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """First and last arrival and number of class records of each burst per semester.

    Bursts are session windows.  No watermark closes them: a late line still
    extends a burst or joins two.  The state is one row per burst, which
    grows with the calendar, not with the lines.
    """
    records = exports.class_records(line_stream(spark, source_dir, file_glob, max_files_per_trigger), ("received_at",))
    # A session ends just before its gap is over, and a gap of exactly the limit is still within the burst.
    session = F.session_window("received_at", f"{GAP_SECONDS} seconds 1 microsecond")
    bursts = (records.select(compacted("semester").alias("semester"), "received_at")
              .groupBy("semester", session)
              .agg(F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"),
                   F.count(F.lit(1)).alias("records"))
              .drop("session_window"))
    before = spark.conf.get(_MERGE_FIRST)
    spark.conf.set(_MERGE_FIRST, "true")
    try:
        query = (bursts.writeStream.outputMode("complete").foreachBatch(sink.version_writer(out))
                 .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(_MERGE_FIRST, before)
    sink.run_until_caught_up(query)
    return sink.latest_version(spark, out)


def upload_bursts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upload bursts of ``class_lines`` read as a stream."""
    return stream_upload_bursts(spark, data_dir, table_glob(tables.CLASS_LINES),
                                out or new_work_dir(spark, "upload_bursts"))


UPLOAD_BURSTS_SQL = (
    "WITH r AS (SELECT " + q.compact("semester") + " AS semester, received_at "
    f"FROM ({q.class_records(extra=', received_at')})), "
    "marked AS (SELECT *, coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER w) "
    f"> {GAP_SECONDS * 1_000_000}, true) AS opens FROM r WINDOW w AS (PARTITION BY semester ORDER BY received_at)), "
    "numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY semester ORDER BY received_at) AS burst FROM marked) "
    "SELECT semester, timezone('UTC', min(received_at)) AS burst_start, timezone('UTC', max(received_at)) AS burst_end, "
    "count(*) AS records FROM numbered GROUP BY semester, burst")
