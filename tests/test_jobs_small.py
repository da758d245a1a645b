"""Jobs on small made-up tables with known answers."""

import datetime

from pyspark.sql import functions as F

from termtally.operators.ranking import max_with_ties, min_with_ties
from termtally.plans import analytics, history, impact, quality
from tests.fixtures import LINE_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _write(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def test_instructor_load(spark, tmp_path):
    schema = "row_id bigint, course_code string, semester string, location string, instructor string"
    _write(spark, tmp_path, "department_sections", [
        (1, "MA 1", "Fall 2030", "Oak 1", " Ann Lee "),
        (1, "MA 1", "Fall 2030", "Oak 1", " Ann Lee "),
        (2, "MA1", "Fall2030", "Oak 1 ", "Ann Lee"),
        (3, None, "Fall 2030", "Carr 9", "Ann Lee"),
        (4, "", "Fall 2030", None, "ann lee"),
        (5, "MA 2", None, "Oak 2", "Ann Lee"),
        (6, "MA 2", "Fall 2030", "Oak 2", " "),
        (7, "MA 2", "Fall 2030", "Oak 2", None),
    ], schema)
    assert _rows(analytics.instructor_load(spark, str(tmp_path))) == [
        ("Fall2030", "Ann Lee", 3, 1, 1), ("Fall2030", "ann lee", 1, 0, 0)]


def test_building_code_collisions(spark, tmp_path):
    schema = "section_id bigint, location string"
    _write(spark, tmp_path, "class_sections", [(1, "Xyz_A 1"), (1, "Xyz_A 1"), (2, "Oak 2"), (3, None)], schema)
    _write(spark, tmp_path, "desk_sections", [(1, "XYZ_A 7"), (2, "Oak 3"), (3, "ARR 1"), (4, "arr 1")], schema)
    assert _rows(quality.building_code_collisions(spark, str(tmp_path))) == [
        ("XYZ_A", "xyz_a", 1), ("Xyz_A", "xyz_a", 2)]


def test_late_line_impact(spark, tmp_path):
    start = datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)
    late = start + datetime.timedelta(days=120, seconds=1)
    line = "x,Fall 2030,{},{},x,x,{},{},120".format
    _write(spark, tmp_path, "class_lines", [
        (1, "a", start, line("Oak 1", "MWF", "Logic", 10)),
        (2, "a", start + datetime.timedelta(days=120), line("Oak 1", "MWF", "Logic", 10)),
        (3, "b", late, line("Elm 1", "MW", "Algebra", 50)),
    ], LINE_SCHEMA)
    _write(spark, tmp_path, "department_lines", [
        (1, "a", start, "1,x,x,Fall 2030,MTH,Oak 1,x,x,x,x,x"),
        (2, "b", late, "2,x,x,Fall 2030,ART,Oak 1,x,x,x,x,x"),
    ], LINE_SCHEMA)
    assert _rows(impact.late_line_impact(spark, str(tmp_path))) == [
        ("building_weekdays_report", "Fall 2030", False), ("busiest_weekdays_report", "Fall 2030", False),
        ("capacity_band_report", "Fall2030", True), ("fewest_rooms_report", "Fall2030", True),
        ("popular_course_report", "Fall2030", True)]


def test_ties_of_a_whole_group(spark):
    rows = spark.range(5_000).select(F.lit("Fall2030").alias("semester"), "id",
                                     F.when(F.col("id") == 7, 2).otherwise(1).alias("n"))
    assert min_with_ties(rows, "semester", "n").count() == 4_999
    assert _rows(max_with_ties(rows, "semester", "n")) == [("Fall2030", 7, 2)]


SECTION_SCHEMA = ("section_id bigint, semester string, location string, days string, course string, "
                  "enrolled string, capacity string")


def test_utilisation_cube_tells_nulls_from_totals(spark, tmp_path):
    _write(spark, tmp_path / "some", "class_sections", [
        (1, None, "Oak 1", "M", "Logic", "1", "2"),
        (2, "Fall 2030", "Oak 1", "MM", "Logic", "1", "2"),
    ], SECTION_SCHEMA)
    got = analytics.utilisation_cube(spark, str(tmp_path / "some")).collect()
    assert len(got) == 12
    assert {(r.semester, r.all_semesters, r.meetings) for r in got if r.all_buildings and r.all_days} == {
        (None, False, 1), ("Fall 2030", False, 2), (None, True, 3)}
    _write(spark, tmp_path / "none", "class_sections", [(1, None, None, "M", "Logic", "1", "2")], SECTION_SCHEMA)
    assert analytics.utilisation_cube(spark, str(tmp_path / "none")).count() == 0


def test_course_offering_runs(spark, tmp_path):
    terms = ["Fall 2030", "Spring 2030", "Fall 2031", "Fall 2033", "Fall 2033", "Fall 33", None]
    _write(spark, tmp_path, "class_sections", [
        (i, term, "Oak 1", "M", "Lo gic", "0", None) for i, term in enumerate(terms)], SECTION_SCHEMA)
    assert _rows(analytics.course_offering_runs(spark, str(tmp_path))) == [
        ("Logic", 2030, 2031, 2), ("Logic", 2033, 2033, 1)]


def test_enrollment_as_of(spark, tmp_path):
    def received(month, day=1, hour=0):
        return datetime.datetime(2030, month, day, hour, tzinfo=datetime.timezone.utc)
    line = "x,{},Oak 1,M,x,x,{},{},9".format
    _write(spark, tmp_path, "class_lines", [
        (1, "a", received(1, 31, 23), line("Fall 2030", "Logic", 10)),
        (1, "a", received(1, 31, 23), line("Fall 2030", "Logic", 10)),
        (2, "b", received(2), line("Fall 2030", "Art", 5)),
        (3, "c", received(4), line("Fall 2030", "Logic", -1)),
        (4, "d", received(5), line("Fall 2030", "Logic", "n/a")),
        (5, "e", received(6), line("Spring 2031", "Logic", 7)),
    ], LINE_SCHEMA)
    month = [datetime.date(2030, m, 1) for m in range(1, 7)]
    assert _rows(history.enrollment_as_of(spark, str(tmp_path))) == [
        ("Fall2030", "Art", month[1], 5), ("Fall2030", "Art", month[3], 5),
        ("Fall2030", "Logic", month[0], 20), ("Fall2030", "Logic", month[1], 20), ("Fall2030", "Logic", month[3], 19),
        ("Spring2031", "Logic", month[5], 7)]
