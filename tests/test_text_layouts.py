"""Saved-aggregate and report text layouts: round trips, order and refusals.

The semesters, courses, buildings and rooms below are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import Row

from termtally.plans import report_jobs, resume, text_io
from termtally.sources import aggregate_text as text


def _new_path(name):
    return os.path.join(tempfile.mkdtemp(prefix="termtally-layout-"), name)


def test_course_totals_round_trip(spark):
    rows = [("Fall2030", "Intro_Logic", 60), ("Fall2030", "Algebra", -3), ("Spring2031", "", 0)]
    df = spark.createDataFrame(rows, "semester string, course string, total_enrolled bigint")
    path = _new_path("totals")
    text.write_aggregate(df, path, text.COURSE_TOTALS)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    saved = lines.selectExpr("0L AS line_id", "'course_totals' AS layout", "line")
    back = resume.saved_course_totals(saved)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@pytest.mark.parametrize("row", [
    ("Fall_2030", "Algebra", 1),      # semester holds the key delimiter
    ("Fall2030", "Alge\tbra", 1),     # tab inside a value
    ("Fall2030", "Alge\nbra", 1),     # line break inside a value
])
def test_ambiguous_course_line_fails(spark, row):
    df = spark.createDataFrame([row], "semester string, course string, total_enrolled bigint")
    with pytest.raises(Exception, match="ambiguous"):
        text.write_aggregate(df, _new_path("bad"), text.COURSE_TOTALS)


def test_capacity_key_cut_at_last_slash(spark):
    saved = spark.createDataFrame([
        Row(line_id=1, layout="building_capacity", line="A/B/Fall2030\t120"),
        Row(line_id=2, layout="building_capacity", line="A/B/Fall2030\t10"),
        Row(line_id=3, layout="building_capacity", line="NoSlash\t5"),
        Row(line_id=4, layout="building_capacity", line="C/Fall2030 99"),
        Row(line_id=5, layout="building_capacity", line="C/Fall2030\tx"),
        Row(line_id=6, layout="course_totals", line="Fall 2030_A_B\t7"),
    ])
    parsed = {r.line_id: (r.semester, r.entity, r.value) for r in text.read_aggregate(saved).collect()}
    assert parsed == {1: ("Fall2030", "A/B", "120"), 2: ("Fall2030", "A/B", "10"),
                      5: ("Fall2030", "C", "x"), 6: ("Fall 2030", "A_B", "7")}
    totals = resume.saved_building_capacity(saved).collect()
    assert [tuple(r) for r in totals] == [("Fall2030", "A/B", 130)]


def test_rooms_with_slash_are_set_aside(spark):
    df = spark.createDataFrame(
        [("Fall2030", "LAW", ["Pine 3/4"], 1), ("Fall2030", "MTH", ["Oak 10", "Oak 101"], 2)],
        "semester string, department string, room_set array<string>, room_count bigint")
    path, rejected = _new_path("rooms"), _new_path("rooms_rejected")
    text.write_aggregate_setting_aside(df, path, rejected, text.DEPARTMENT_ROOMS)
    assert [r.value for r in spark.read.text(path).collect()] == ["Fall2030_MTH\tOak 10/Oak 101/"]
    kept = spark.read.parquet(rejected).collect()
    assert [(r.department, r.problem is not None) for r in kept] == [("LAW", True)]


def test_report_lines_are_ordered_with_trailing_pipe(spark):
    report = spark.createDataFrame(
        [("Spring 2031", 1, "M", 1), ("Fall 2030", 2, "M", 2), ("Fall 2030", 1, "R", 3),
         ("Fall 2030", 3, "T", 2), ("Spring 2031", 2, "W", 1)],
        "semester string, rank bigint, day string, meetings bigint")
    path = _new_path("report")
    text.write_report_lines(text_io.busiest_weekdays_lines(report), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["Fall 2030\tR_3|M_2|T_2|", "Spring 2031\tM_1|W_1|"]
    with pytest.raises(Exception):
        text.write_report_lines(text_io.busiest_weekdays_lines(report), path)


def test_busiest_buildings_report_line(spark):
    report = spark.createDataFrame(
        [("Fall 2030", "Oak", 5), ("Fall 2030", "Elm_A", 5)],
        "semester string, building string, day_count bigint")
    lines = report_jobs.busiest_buildings_lines(report).collect()
    assert [(r.line, r.problem) for r in lines] == [("Fall 2030\t5_Elm_A|5_Oak", None)]


def test_department_with_underscore_is_refused_in_report(spark):
    report = spark.createDataFrame(
        [("Fall2030", "A_B", 1), ("Fall2030", "C", 1), ("Spring2031", "D", 2)],
        "semester string, department string, room_count bigint")
    rows = {r.semester: r.problem for r in report_jobs.fewest_rooms_lines(report).collect()}
    assert rows["Fall2030"] is not None and rows["Spring2031"] is None


def test_write_report_job_keeps_semester_order(spark, sf001):
    lines = [r.line for r in text_io.write_report(spark, sf001).collect()]
    semesters = [line.split("\t")[0] for line in lines]
    assert semesters == sorted(semesters, key=lambda s: s.encode("utf-8"))
    assert all(line.endswith("|") for line in lines)


def test_report_from_saved_text_equals_direct(spark, sf001):
    from termtally.plans import report_jobs, stages

    out = _new_path("job")
    direct = sorted(map(tuple, report_jobs.popular_course_report(spark, sf001, out).collect()))
    saved = text.saved_lines_from_text(spark, out + "/first_level", text.COURSE_TOTALS)
    resumed = sorted(map(tuple, stages.most_popular(resume.saved_course_totals(saved)).collect()))
    assert direct == resumed


@pytest.mark.parametrize("layout,build,restore", [
    (text.BUILDING_DAYS, "building_day_sets", resume.saved_building_days),
    (text.BUILDING_CAPACITY, "building_capacity_totals", resume.saved_building_capacity),
    (text.WEEKDAY_COUNTS, "weekday_counts", resume.saved_weekday_counts),
])
def test_layout_round_trips(spark, sf001, layout, build, restore):
    from termtally.plans import stages
    typed = getattr(stages, build)(stages.class_section_records(spark, sf001))
    path = _new_path(layout.name)
    text.write_aggregate(typed, path, layout)
    back = restore(text.saved_lines_from_text(spark, path, layout))
    expected = typed.select(*back.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_text_scan_of_raw_export(spark):
    from termtally.sources import exports
    from tests.fixtures import CLASS_LINES
    path = _new_path("export.csv")
    with open(path, "w") as f:
        f.write("\n".join(CLASS_LINES) + "\n")
    records = exports.read_class_schedule_text(spark, path)
    assert records.count() == 11


def test_report_refuses_pipe_in_semester(spark):
    report = spark.createDataFrame([("Fall|2030", 1, "M", 2)],
                                   "semester string, rank bigint, day string, meetings bigint")
    with pytest.raises(Exception, match="ambiguous"):
        text.write_report_lines(text_io.busiest_weekdays_lines(report), _new_path("pipe"))


def test_report_job_refuses_existing_output(spark, sf0001):
    from termtally.plans import report_jobs
    out = _new_path("job")
    report_jobs.capacity_band_report(spark, sf0001, out)
    assert sorted(os.listdir(out)) == ["first_level", "first_level.parquet", "first_level_rejected",
                                       "report", "report.parquet", "report_rejected"]
    with pytest.raises(Exception):
        report_jobs.capacity_band_report(spark, sf0001, out)
