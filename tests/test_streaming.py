"""Streaming jobs: files arriving over several runs give the batch answer,
with nothing counted twice across restarts."""

import datetime
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
import pyarrow.parquet as pq
from termtally.streaming import bursts, matches, resent, summaries
from tests.fixtures import CLASS_LINES, DEPARTMENT_LINES


def _write_file(folder, name, rows):
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "source_file": pa.array([r[1] for r in rows]),
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "line": pa.array([r[3] for r in rows]),
    })
    pq.write_table(table, os.path.join(folder, name))


def _rows(df):
    return sorted(tuple(x if not isinstance(x, list) else tuple(x) for x in r) for r in df.collect())


def _at(days, seconds=0):
    return datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=days, seconds=seconds)


def test_resent_lines_across_restarts(spark):
    src, out = tempfile.mkdtemp(prefix="termtally-src-"), tempfile.mkdtemp(prefix="termtally-out-") + "/o"
    _write_file(src, "class_1.parquet", [(1, "a", _at(0), "x"), (1, "a", _at(0), "x"), (2, "a", _at(0), "x "),
                                         (3, "a", _at(1), "")])
    run = lambda: _rows(resent.stream_resent_lines(spark, src, "class_*.parquet", out, groups=3).select(
        "line_id", "previous_line_id"))
    assert run() == []
    # Exactly the limit after the first line, and one second more.
    _write_file(src, "class_2.parquet", [(5, "b", _at(91, 1), ""), (4, "b", _at(90), "x"), (6, "b", _at(91, 2), "")])
    assert run() == [(4, 1), (6, 5)]
    assert run() == [(4, 1), (6, 5)]
    _write_file(src, "class_3.parquet", [(7, "c", _at(92), "x"), (8, "c", _at(92), "x")])
    assert run() == [(4, 1), (6, 5), (7, 4), (8, 7)]


def test_resent_lines_forget_old_texts():
    class State:
        hasTimedOut = exists = False

        def update(self, value):
            self.get, self.exists = value, True

        def setTimeoutTimestamp(self, _):
            pass

    day, state = 86_400_000_000, State()
    for first in range(0, 1_000, 100):
        lines = [(f"text {i}", i, "a", i * day) for i in range(first, first + 100)]
        list(resent._repeats(None, iter([pd.DataFrame(lines, columns=["text", "line_id", "source_file", "at"])]), state))
        assert len(state.get[0]) == 91


def test_matches_of_two_feeds_across_restarts(spark):
    src, out = tempfile.mkdtemp(prefix="termtally-src-"), tempfile.mkdtemp(prefix="termtally-out-") + "/o"
    class_line = "1,Fall 2030,Oak 1,{},0900,1000,Logic,1,2".format
    department_line = "1,x,x,Fall2030,MTH,Oak  1,{},0900,{},x,1".format
    run = lambda: _rows(matches.stream_feed_matches(spark, src, "class_*.parquet", "dept_*.parquet", out).select(
        "class_line_id", "department_line_id"))
    _write_file(src, "class_1.parquet", [(1, "a", _at(0), class_line("MW")), (1, "a", _at(0), class_line("MW")),
                                         (2, "a", _at(0), class_line("F-M"))])
    _write_file(src, "dept_1.parquet", [(1, "d", _at(0), department_line("M", 1000))])
    assert run() == []
    _write_file(src, "dept_2.parquet", [(2, "d", _at(90), department_line("WM", 1015)),
                                        (3, "d", _at(90, 1), department_line("WM", 1015))])
    _write_file(src, "class_2.parquet", [(3, "a", _at(91), class_line("MWW"))])
    assert run() == [(1, 2), (3, 2), (3, 3)]
    assert run() == [(1, 2), (3, 2), (3, 3)]


def test_matches_keep_only_lines_that_may_still_match(spark):
    src, out = tempfile.mkdtemp(prefix="termtally-src-"), tempfile.mkdtemp(prefix="termtally-out-") + "/o"
    days = range(0, 1_000, 10)
    _write_file(src, "class_1.parquet", [(i, "a", _at(i), f"1,Fall 2030,Oak {i},M,0900,1000,Logic,1,2") for i in days])
    _write_file(src, "dept_1.parquet", [(i, "d", _at(i), f"1,x,x,Fall 2030,MTH,Oak {i},M,0900,1000,x,1") for i in days])
    found = matches.stream_feed_matches(spark, src, "class_*.parquet", "dept_*.parquet", out)
    assert _rows(found.select("class_line_id", "department_line_id")) == [(i, i) for i in days]
    kept = spark.read.parquet(out + "/open_lines")
    assert _rows(kept.groupBy("feed").agg(F.min("line_id"), F.count("*"))) == [("class", 870, 13), ("department", 870, 13)]


def test_late_line_joins_two_bursts(spark):
    src, out = tempfile.mkdtemp(prefix="termtally-src-"), tempfile.mkdtemp(prefix="termtally-out-") + "/o"
    line = "1,Fall 2030,x,x,x,x,x,x,x"
    run = lambda: sorted((r.n, r.records) for r in bursts.stream_upload_bursts(
        spark, src, "class_*.parquet", out).select(
            ((F.unix_seconds("burst_end") - F.unix_seconds("burst_start"))).alias("n"), "records").collect())
    _write_file(src, "class_1.parquet", [(1, "a", _at(0), line), (2, "a", _at(1), line), (3, "a", _at(2, 1), line),
                                         (4, "a", _at(4, 1), line), (5, "a", _at(9), "too,short")])
    assert run() == [(0, 1), (0, 1), (86400, 2)]
    _write_file(src, "class_2.parquet", [(6, "b", _at(3, 1), line), (6, "b", _at(3, 1), line)])
    assert run() == [(86400, 2), (172800, 4)]


def test_room_summaries_add_up(spark):
    src, out = tempfile.mkdtemp(prefix="termtally-src-"), tempfile.mkdtemp(prefix="termtally-out-") + "/o"
    rows = lambda first, last: [(i, f"file {first}", _at(0), f"1,x,x,Fall 2030,{'MTH' if i % 3 else 'ART'},Oak {i},x,x,x,x,x")
                                for i in range(first, last)]
    _write_file(src, "dept_1.parquet", rows(0, 900))
    summaries.add_room_summaries(spark, src, "dept_*.parquet", out)
    # The second file repeats a third of the first; the third is the second, sent again.
    _write_file(src, "dept_2.parquet", rows(600, 1_500))
    _write_file(src, "dept_3.parquet", rows(600, 1_500))
    summaries.add_room_summaries(spark, src, "dept_*.parquet", out)
    counts = dict(_rows(summaries.estimated_room_counts(spark, out)))
    assert abs(counts["MTH"] - 1_000) <= 50 and abs(counts["ART"] - 500) <= 25
    assert spark.read.parquet(out + "/summaries").select(F.max(F.length("rooms"))).first()[0] < 5_000
