"""The five reports on small made-up exports with known answers."""

from termtally.plans import stages
from termtally.sources import exports
from tests.fixtures import CLASS_LINES, DEPARTMENT_LINES, lines_df


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_scan_keeps_exact_widths(spark):
    records = exports.class_records(lines_df(spark, CLASS_LINES))
    assert records.count() == 11
    dept = exports.department_records(lines_df(spark, DEPARTMENT_LINES))
    assert dept.count() == 10


def test_most_popular_course(spark):
    records = exports.class_records(lines_df(spark, CLASS_LINES))
    got = _rows(stages.most_popular(stages.course_totals(records)), ["semester"])
    assert got == [("Fall2030", "Algebra", 60), ("Spring2031", "", 0), ("Summer2031", "Algebra", 7)]


def test_busiest_buildings_keeps_ties(spark):
    records = exports.class_records(lines_df(spark, CLASS_LINES))
    got = _rows(stages.busiest(stages.building_day_sets(records)), ["semester", "building"])
    assert got == [("Fall 2030", "Elm_A", 5), ("Fall 2030", "Oak", 5), ("Spring 2031", "Oak", 2),
                   ("Summer 2031", "Elm", 1)]


def test_fewest_rooms(spark):
    dept = exports.department_records(lines_df(spark, DEPARTMENT_LINES))
    got = _rows(stages.fewest(stages.department_room_counts(dept)), ["semester", "department"])
    assert got == [("Fall2030", "ART", 1), ("Fall2030", "LAW", 1), ("Spring2031", "MTH", 2)]
    sets = {(r.semester, r.department): list(r.room_set)
            for r in stages.department_room_sets(dept).collect()}
    assert sets[("Fall2030", "MTH")] == ["Oak 10", "Oak 101"]
    assert sets[("Fall2030", "LAW")] == ["Pine 3/4"]
    assert ("Fall2030", "BIO") not in sets


def test_capacity_band_excludes_limits_and_keeps_zero(spark):
    records = exports.class_records(lines_df(spark, CLASS_LINES))
    totals = stages.building_capacity_totals(records)
    by_key = {(r.semester, r.building): r.total_capacity for r in totals.collect()}
    assert by_key[("Fall2030", "Oak")] == 101
    assert by_key[("Fall2030", "Elm_A")] == 100
    assert by_key[("Fall2030", "Carr")] == 149
    assert by_key[("Fall2030", "Pine")] == 150
    got = _rows(stages.in_band(totals), ["semester"])
    assert got == [("Fall2030", 2), ("Spring2031", 0), ("Summer2031", 2)]


def test_busiest_weekdays(spark):
    records = exports.class_records(lines_df(spark, CLASS_LINES))
    got = _rows(stages.top_weekdays(stages.weekday_counts(records)), ["semester", "rank"])
    assert got == [("Fall 2030", 1, "R", 3), ("Fall 2030", 2, "M", 2), ("Fall 2030", 3, "T", 2),
                   ("Spring 2031", 1, "M", 1), ("Spring 2031", 2, "W", 1), ("Summer 2031", 1, "S", 1)]
