"""Room use, clashes and overlaps on small made-up timetables."""

from pyspark.sql import functions as F

from termtally.operators.intervals import open_spans
from termtally.plans import rooms
from tests.fixtures import lines_df


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _use(spark, *lines):
    return _rows(rooms.room_use(rooms.room_slots(lines_df(spark, lines))))


def test_room_use(spark):
    assert _use(
        spark,
        "1,Fall 2030,Oak 1,MW,0900,1000,Logic,1,2",
        "1,Fall 2030,Oak 1,MW,0900,1000,Logic,1,2",         # sent again: one section
        "2,Fall  2030, Oak  1,M,0930,1030,Law,1,2",         # clashes on Monday, 09:30 to 10:00
        "3,Fall 2030,Oak 1,W,1000,1015,Art,1,2",            # touches, no clash
        "4,Fall 2030,Oak 1,U-M,0900,1000,Art,1,2",          # no day code: a section without minutes
        "5,Fall 2030,Elm 1,MMM,0000,2359,Art,1,2",
    ) == [("Fall2030", "Elm 1", 1, 1439, 0), ("Fall2030", "Oak 1", 4, 60 + 60 + 30 + 15, 30)]


def test_rows_that_occupy_no_room(spark):
    line = "1,Fall 2030,{},{},{},{},Art,1,2".format
    assert _use(
        spark,
        line("TBA", "M", "0900", "1000"), line("Arr Arr", "M", "0900", "1000"), line("Oak 1", "arr", "0900", "1000"),
        line("Oak 1", "M", "900", "1000"), line("Oak 1", "M", "0960", "1100"), line("Oak 1", "M", "0900", "2400"),
        line("Oak 1", "M", "1000", "1000"), line("Oak 1", "M", "1000", "0900"), line("Oak 1", "M", "", "x"),
        line("Oak 1", "", "0900", "1000"), "1,Fall 2030,Oak 1,M,0900,1000,Art,1") == []


def test_open_spans_of_a_crowded_key(spark):
    spans = spark.range(3_000).select(F.lit("a").alias("k"), (F.col("id") % 3).cast("int").alias("s"),
                                      F.lit(5).alias("e"), F.lit(2).alias("n"))
    assert _rows(open_spans(spans, ["k"], "s", "e", "n")) == [
        ("a", 0, 1, 2_000), ("a", 1, 2, 4_000), ("a", 2, 5, 6_000)]


def test_time_clashes(spark):
    schema = "{} long, semester string, location string, days string, start_time string, end_time string"
    classes = spark.createDataFrame([
        (1, "Fall 2030", "Oak 1", "MW", "0800", "1300"),    # touches three buckets on two shared days
        (2, "Fall 2030", "Oak 1", "T", "0900", "1000"),
        (3, None, "Oak 1", "MW", "0800", "1300"),
        (4, "Fall 2030", "Oak 1", None, "0800", "1300"),
    ], schema.format("a"))
    departments = spark.createDataFrame([
        (10, "Fall2030", "Oak  1 ", "WM", "0800", "0900"),  # the same section listed twice
        (11, "Fall2030", "Oak 1", "WMF", "0900", "1230"),
        (12, "Fall2030", "Oak 1", "M", "1300", "1400"),     # touches
        (13, "Fall2030", "oak 1", "M", "0900", "1000"),     # another room
        (14, "Fall2030", "Oak 1", "TT", "0959", "1001"),
        (15, None, "Oak 1", "MW", "0900", "1300"),
    ], schema.format("b"))
    got = rooms.time_clashes(rooms.placed_sections(classes, ["a"]), rooms.placed_sections(departments, ["b"]))
    assert _rows(got.select("a", "b")) == [(1, 11), (2, 14)]
    assert rooms.time_clashes(rooms.placed_sections(classes.limit(0), ["a"]),
                              rooms.placed_sections(departments, ["b"])).count() == 0
