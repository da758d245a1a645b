"""Estimates from small saved summaries to which new export files are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import compacted, room_of
from termtally.operators.filters import located_department_rows
from termtally.session import new_work_dir
from termtally.sources import exports, tables
from termtally.streaming import sink
from termtally.streaming.jobs import line_stream, table_glob

#: Registers of a summary as a power of two: at most 4 KB and a standard error of 1.6 %.
REGISTERS = 12


def add_room_summaries(spark: SparkSession, source_dir: str, file_glob: str, out: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Summarise the rooms of each department in the export files that have
    arrived since the last call, and append the summaries to ``out``.

    Files read before are not read again.  A room counts once however often it
    is added, so a file sent twice, or a batch repeated after a stop, changes
    no estimate.
    """
    records = exports.department_records(
        line_stream(spark, source_dir, file_glob, max_files_per_trigger), ("source_file",))
    rooms = (located_department_rows(records)
             .select("source_file", compacted("department").alias("department"), room_of("location").alias("room"))
             .where(F.col("department").isNotNull() & (F.col("room") != "")))

    def save(batch: DataFrame, _: int) -> None:
        (batch.groupBy("source_file", "department").agg(F.hll_sketch_agg("room", REGISTERS).alias("rooms"))
         .write.mode("append").parquet(f"{out}/summaries"))

    sink.run_until_caught_up(rooms.writeStream.foreachBatch(save)
                             .option("checkpointLocation", f"{out}/_checkpoint")
                             .trigger(availableNow=True).start())


def estimated_room_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rooms that each department has ever used, from the summaries alone."""
    return (spark.read.parquet(f"{out}/summaries").groupBy("department")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("rooms")).alias("room_count_estimate")))


def room_count_sketches(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Estimated number of rooms each department of ``department_lines`` has ever used."""
    out = out or new_work_dir(spark, "room_count_sketches")
    add_room_summaries(spark, data_dir, table_glob(tables.DEPARTMENT_LINES), out)
    return estimated_room_counts(spark, out)
