"""Export lines that repeat an earlier line, reported as they arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from termtally.session import new_work_dir
from termtally.sources import tables
from termtally.streaming import sink
from termtally.streaming.jobs import line_stream, table_glob

#: A line counts as re-sent if its text was last received at most so long ago.
LIMIT_SECONDS = 90 * 86400

_MICROS = 1_000_000
_REPORT = "line_id long, source_file string, at long, previous_line_id long, previous_at long"
_LATEST = "text array<string>, at array<long>, line_id array<long>"


def _repeats(_, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reports for the new lines of a group of texts; the state is the latest
    line of each text, by its digest."""
    if state.hasTimedOut:
        state.remove()
        return
    lines = pd.concat([frame.assign(new=True) for frame in chunks])
    if state.exists:
        latest = pd.DataFrame(dict(zip(["text", "at", "line_id"], state.get))).assign(new=False)
        lines = pd.concat([latest, lines])
    # A remembered line comes first, so a copy of it that is loaded later is no new line.
    lines = lines.drop_duplicates("line_id").sort_values(["text", "at", "line_id"])
    text, at, line_id = (lines[c].to_numpy() for c in ("text", "at", "line_id"))
    again = lines["new"].to_numpy()[1:] & (text[1:] == text[:-1]) & (np.diff(at) <= LIMIT_SECONDS * _MICROS)
    yield (lines[["line_id", "source_file", "at"]][1:]
           .assign(previous_line_id=line_id[:-1], previous_at=at[:-1])[again])
    newest = int(at.max())
    kept = lines.drop_duplicates("text", keep="last")
    kept = kept[kept["at"] >= newest - LIMIT_SECONDS * _MICROS]
    state.update(tuple(kept[c].tolist() for c in ("text", "at", "line_id")))
    state.setTimeoutTimestamp(newest // 1000 + LIMIT_SECONDS * 1000 + 1)


def stream_resent_lines(spark: SparkSession, source_dir: str, file_glob: str, out: str,
                        max_files_per_trigger: int | None = None, groups: int = 1024) -> DataFrame:
    """Every line whose exact text was received before within the limit, with
    the last line that held it.

    The state holds the digest of each text and its latest line, and forgets
    those that no new line can be near enough to.  Texts are dealt into ``groups``
    by digest, because each group costs a call of Python; choose more of them for a feed with
    hundreds of millions of lines in the limit, and keep the number for the life of ``out``.

    Lines must come in order of ``received_at`` from one micro-batch to the
    next; within one, any order will do.  A group's new lines are sorted in
    memory without their text, so ``max_files_per_trigger`` bounds what they take.
    """
    text = F.md5("line")
    lines = (line_stream(spark, source_dir, file_glob, max_files_per_trigger)
             .withWatermark("received_at", "1 hour")
             .select(F.pmod(F.xxhash64(text), F.lit(groups)).alias("group"), text.alias("text"), "line_id",
                     "source_file", "received_at", F.unix_micros("received_at").alias("at")))
    reports = lines.groupBy("group").applyInPandasWithState(
        _repeats, _REPORT, _LATEST, "append", GroupStateTimeout.EventTimeTimeout)
    return sink.append_new_rows(
        reports.select("line_id", "source_file", F.timestamp_micros("at").alias("received_at"), "previous_line_id",
                       F.timestamp_micros("previous_at").alias("previous_received_at")), out, "resent")


def resent_lines_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Re-sent lines of ``class_lines`` read as a stream."""
    return stream_resent_lines(spark, data_dir, table_glob(tables.CLASS_LINES),
                               out or new_work_dir(spark, "resent_lines_stream"))


RESENT_LINES_STREAM_SQL = (
    "SELECT line_id, source_file, timezone('UTC', received_at) AS received_at, previous_line_id, "
    "timezone('UTC', previous) AS previous_received_at FROM ("
    "SELECT *, lag(line_id) OVER w AS previous_line_id, lag(received_at) OVER w AS previous "
    "FROM (SELECT DISTINCT * FROM class_lines) WINDOW w AS (PARTITION BY line ORDER BY received_at, line_id)) "
    f"WHERE epoch_us(received_at) - epoch_us(previous) <= {LIMIT_SECONDS * _MICROS}")
