"""Lines of the two exports that list the same section, paired as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans import duckdb_rules as q
from termtally.plans.rooms import placed_sections
from termtally.session import new_work_dir
from termtally.sources import exports, tables
from termtally.streaming import sink
from termtally.streaming.jobs import line_stream, table_glob

#: Lines match if they were received at most so long apart.
LIMIT_HOURS = 90 * 24
#: An export file holds a month of lines, so a line can be that much older than the newest one read.
LATENESS_HOURS = 31 * 24
PAIR = "class_line_id long, department_line_id long, semester string, room string"


def _slots(lines: DataFrame, records, feed: str) -> DataFrame:
    """Where and when each line's section meets."""
    return (placed_sections(records(lines, ("line_id", "received_at")), ("line_id", "received_at"))
            .where(F.size("days") > 0)
            .select(F.lit(feed).alias("feed"), "line_id", "received_at", "semester", "room", "days", "start_minute"))


def _still_open(lines: DataFrame) -> DataFrame:
    """The lines that one yet to come may match: all, until both feeds have sent some."""
    newest = [r.at for r in lines.groupBy("feed").agg(F.max("received_at").alias("at")).collect()]
    if len(newest) < 2:
        return lines
    return lines.where(F.col("received_at") >= F.lit(min(newest)) - F.expr(f"INTERVAL {LIMIT_HOURS + LATENESS_HOURS} HOURS"))


def _pairs(lines: DataFrame) -> DataFrame:
    """Matches in which at least one line is new."""
    def side(feed: str, name: str) -> DataFrame:
        return lines.where(F.col("feed") == feed).drop("feed").withColumnsRenamed(
            {c: f"{name}_{c}" for c in ("line_id", "received_at", "new")})

    limit = F.expr(f"INTERVAL {LIMIT_HOURS} HOURS")
    at, other = F.col("class_received_at"), F.col("department_received_at")
    return (side(exports.CLASS, "class").join(side(exports.DEPARTMENT, "department"), ["semester", "room", "days", "start_minute"])
            .where((at >= other - limit) & (at <= other + limit) & (F.col("class_new") | F.col("department_new")))
            .select("class_line_id", "department_line_id", "semester", "room"))


def _match_writer(out: str):
    """A ``foreachBatch`` function that appends each batch's matches to ``out/pairs``.

    The lines that may still match are handed from batch to batch in
    ``out/open_lines``.  A batch repeated after a stop finds the same lines there,
    so it gives the same pairs, and only missing ones are appended."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, line = batch.sparkSession, ["feed", "line_id"]
        lines = batch.dropDuplicates(line).withColumn("new", F.lit(True))
        known = sink.read_if_written(spark, f"{out}/open_lines/{sink.BATCH}={batch_id - 1}", batch.schema)
        if known is not None:
            lines = lines.join(known.select(*line), line, "left_anti").unionByName(known.withColumn("new", F.lit(False)))
        lines = lines.persist()
        try:
            sink.append_missing(spark, _pairs(lines), ["class_line_id", "department_line_id"],
                                f"{out}/pairs/{sink.BATCH}={batch_id}")
            sink.append_missing(spark, _still_open(lines).drop("new"), line, f"{out}/open_lines/{sink.BATCH}={batch_id}")
        finally:
            lines.unpersist()
    return write


def stream_feed_matches(spark: SparkSession, source_dir: str, class_glob: str, department_glob: str,
                        out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs of a class and a department line with equal semester, room, days
    and start, received within the limit of each other.

    A pair is given once its second line has arrived.  Lines meet in an ordinary
    join that can spill to disk, so a first batch may hold years of them; what is
    kept for later batches are the lines of the last months.
    """
    lines = (_slots(line_stream(spark, source_dir, class_glob, max_files_per_trigger),
                    exports.class_meeting_records, exports.CLASS)
             .unionByName(_slots(line_stream(spark, source_dir, department_glob, max_files_per_trigger),
                                 exports.department_meeting_records, exports.DEPARTMENT)))
    sink.run_until_caught_up(lines.writeStream.option("checkpointLocation", f"{out}/_pairs_checkpoint")
                             .foreachBatch(_match_writer(out)).trigger(availableNow=True).start())
    pairs = sink.read_if_written(spark, f"{out}/pairs", PAIR)
    return spark.createDataFrame([], PAIR) if pairs is None else pairs.drop(sink.BATCH)


def feed_match_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Matches of ``class_lines`` and ``department_lines`` read as streams."""
    return stream_feed_matches(spark, data_dir, table_glob(tables.CLASS_LINES), table_glob(tables.DEPARTMENT_LINES),
                               out or new_work_dir(spark, "feed_match_stream"))


def _slots_sql(table: str, width: int, positions: list[int]) -> str:
    lines = f"SELECT DISTINCT line_id, received_at, line FROM {table}"
    records = q.meeting_records(lines, width, positions, "line_id, received_at")
    return f"SELECT * FROM ({q.placed_sections(records, 'line_id, received_at')}) WHERE len(days) > 0"


FEED_MATCH_STREAM_SQL = (
    "SELECT c.line_id AS class_line_id, d.line_id AS department_line_id, c.semester, c.room "
    f"FROM ({_slots_sql('class_lines', 9, [2, 3, 4, 5, 6])}) c "
    f"JOIN ({_slots_sql('department_lines', 11, [4, 6, 7, 8, 9])}) d "
    "ON c.semester = d.semester AND c.room = d.room AND c.days = d.days AND c.start_minute = d.start_minute "
    f"AND abs(epoch_us(c.received_at) - epoch_us(d.received_at)) <= {LIMIT_HOURS * 3600 * 1_000_000}")
