"""Column rules on hand-written values, including odd ones (all made up for
the tests)."""

import pytest
from pyspark.sql import functions as F

from termtally.functions.days import day_code, week_position
from termtally.functions.rules import is_dept_located, is_located, is_scheduled
from termtally.functions.text import building_of, compacted, count_of, field_count, room_of


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


DAY_CASES = {
    "TTH": "TR", "Th": "R", "MTWTHF": "MTWTR", "MTWTH": "MTWR", "TH": "R",
    "M-TH": "M-R", "THF": "TR", "M-F": "MTWRF", "M-S": "MTWRFS", "S-U": "SU",
    "M-WF": "MTW", "MW-F": "", "T-M": "", "F-M": None, "m-f": None, "M-": None,
    "H": None, " TR ": "TR", "TBA": "TBA", "mwf": "mwf", "MM": "MM", "": "",
    "\tMW\r": "MW", None: None,
}


def test_day_codes(spark):
    values = list(DAY_CASES)
    assert _apply(spark, values, day_code) == [DAY_CASES[v] for v in values]


COUNT_CASES = {
    " 25": 25, "-1": -1, "+7": 7, "2000000000": 2000000000, "2147483647": 2147483647,
    "2147483648": None, "-2147483648": -2147483648, "12.0": None, "n/a": None,
    "TBD": None, "": None, None: None, "\t12\r": 12, "007": 7, "1_000": None,
    "1 2": None, "+": None, "٣": None,
}


def test_counts(spark):
    values = list(COUNT_CASES)
    assert _apply(spark, values, count_of) == [COUNT_CASES[v] for v in values]


def test_compacted_keeps_other_spaces(spark):
    values = ["Fall  2014", " Fall 2014", "Fall2014", "fall\t2014\r", "A B", None]
    assert _apply(spark, values, compacted) == [
        "Fall2014", "Fall2014", "Fall2014", "fall2014", "A B", None]


def test_building_codes(spark):
    values = ["KRL 538", " KRL 5", "TBA", "KRL\t5", "Xyz_A 1", "", None, "A B 1"]
    assert _apply(spark, values, building_of) == [
        "KRL", "", "TBA", "KRL", "Xyz_A", "", None, "A B"]


def test_rooms_are_stripped_of_controls_only(spark):
    values = [" KRL 10 ", "KRL  10", "\tKRL 10\r", " KRL"]
    assert _apply(spark, values, room_of) == ["KRL 10", "KRL  10", "KRL 10", " KRL"]


@pytest.mark.parametrize("rule,kept,dropped", [
    (is_located,
     ["unknown ", " ARR", "CARR 2", "Harrim 4", "TBA", "Online", "", "KRL 1"],
     ["Arr Arr", "ARR", "Arranged", "unknown", "UNKNOWN", "Unknwn", None]),
    (is_dept_located,
     ["unknown ", "TBA", "", "KRL 1"],
     ["CARR 2", "Harrim 4", " ARR", "Arr", "unknown", "Unknwn", None]),
    (is_scheduled,
     ["TBA", "", " arr", "ARRX", "MWF"],
     ["UNKWN", "Unk", "ARR", "arr", "unknown", None]),
])
def test_row_rules(spark, rule, kept, dropped):
    values = kept + dropped
    got = _apply(spark, values, rule)
    assert got == [True] * len(kept) + [False] * len(dropped)


def test_field_counts(spark):
    values = ["a,b,,", "", "x,y,,\r", ",,,", "a,\"b,c\",d", "a,,b"]
    assert _apply(spark, values, field_count) == [2, 1, 4, 1, 4, 3]


def test_week_position(spark):
    values = ["M", "U", "R", "x", "-"]
    assert _apply(spark, values, week_position) == [1, 7, 4, 8, 8]
