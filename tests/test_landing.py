"""Landing is idempotent: reruns, repeated input and resumed runs leave each
line exactly once."""

import datetime
import tempfile

from pyspark.sql import functions as F

from termtally.plans import landing
from tests.fixtures import CLASS_LINES, LINE_SCHEMA, line_rows


def _lines(spark):
    first = line_rows(CLASS_LINES[:7], source="sched_203001.csv")
    second = [(100 + i, "sched_203002.csv", ts + datetime.timedelta(days=40), text)
              for i, (_, _, ts, text) in enumerate(line_rows(CLASS_LINES[7:]))]
    # Line 3 loaded twice: same id, identical row.
    return spark.createDataFrame(first + second + [first[2]], LINE_SCHEMA)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_once_per_line(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="termtally-land-") + "/t"
    landed = landing.land_class_lines(spark, lines, target)
    assert landed.columns == landing.CLASS_RECORD_COLUMNS
    rows = _table(landed)
    assert len(rows) == 11 and len({r[0] for r in rows}) == 11
    quarantine = spark.read.parquet(target + "/quarantine")
    assert sorted(r.field_count for r in quarantine.collect()) == [8, 10]
    # A rerun on the same input, and on input that repeats landed lines.
    assert _table(landing.land_class_lines(spark, lines, target)) == rows
    assert _table(landing.land_class_lines(spark, lines.unionByName(lines), target)) == rows


def test_resume_lands_only_new_files(spark):
    lines = _lines(spark)
    full = _table(landing.land_class_lines(
        spark, lines, tempfile.mkdtemp(prefix="termtally-land-") + "/t"))
    target = tempfile.mkdtemp(prefix="termtally-land-") + "/t"
    landing.land_class_lines(spark, lines.where(F.col("source_file") == "sched_203001.csv"), target)
    assert _table(landing.land_class_lines(spark, lines, target)) == full


def test_stop_after_records_before_log(spark):
    """Records written but the file not yet logged: the next run adds only
    the lines that are missing."""
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="termtally-land-") + "/t"
    full = _table(landing.land_class_lines(spark, lines, target + "-ref"))
    # A stop part way through a file: only some of its records were written.
    partial = lines.where((F.col("source_file") == "sched_203001.csv") & (F.col("line_id") <= 4))
    from termtally.sources import exports
    (exports.class_records(partial, keep=("line_id", "source_file", "received_at"))
        .dropDuplicates(["line_id"])
        .write.partitionBy("source_file").parquet(target + "/records"))
    assert _table(landing.land_class_lines(spark, lines, target)) == full


def test_file_that_grew_lands_its_new_lines(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="termtally-land-") + "/t"
    full = _table(landing.land_class_lines(spark, lines, target + "-ref"))
    landing.land_class_lines(spark, lines.where("line_id % 2 = 0"), target)
    assert _table(landing.land_class_lines(spark, lines, target)) == full
