"""Properties: day codes follow their written rules on random text, and
results do not depend on how the input is partitioned or ordered."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.functions.days import WEEK, day_code
from termtally.plans import stages
from tests.oracle import spark_rows


def _strip(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def expected_day_code(d):
    """The day-code rules, written out plainly as a brute-force check."""
    if d is None:
        return None
    if "h" in d or "H" in d:
        return None if len(d) < 2 else _strip(d[:-2] + "R")
    if "-" in d:
        if len(d) < 3:
            return None
        s, e = WEEK.find(d[0]), WEEK.find(d[2])
        if s == -1 or e < s - 1:
            return None
        return WEEK[s:e + 1]
    return _strip(d)


ALPHABET = WEEK + "hH- \t\r" + string.ascii_lowercase[:4] + "TB"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=7)), min_size=1, max_size=40))
def test_day_code_matches_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string")
    got = [r.c for r in df.select("i", day_code("d").alias("c")).orderBy("i").collect()]
    assert got == [expected_day_code(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    records = stages.class_section_records(spark, sf001)
    shuffled = records.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for build in (lambda r: stages.most_popular(stages.course_totals(r)),
                  lambda r: stages.busiest(stages.building_day_sets(r)),
                  lambda r: stages.top_weekdays(stages.weekday_counts(r)),
                  lambda r: stages.in_band(stages.building_capacity_totals(r))):
        assert sorted(spark_rows(build(records))) == sorted(spark_rows(build(shuffled)))


def test_first_level_sums_equal_filtered_input(spark, sf001):
    records = stages.class_section_records(spark, sf001)
    totals = stages.course_totals(records).agg(F.sum("total_enrolled")).first()[0]
    inputs = stages.course_enrollment_inputs(records).where(
        F.col("semester").isNotNull() & F.col("course").isNotNull()).agg(F.sum("enrolled")).first()[0]
    assert totals == inputs


def test_winners_are_group_extremes(spark, sf001):
    records = stages.class_section_records(spark, sf001)
    days = stages.building_day_sets(records)
    best = dict(days.groupBy("semester").agg(F.max("day_count")).collect())
    for row in stages.busiest(days).collect():
        assert row.day_count == best[row.semester]
    top = stages.top_weekdays(stages.weekday_counts(records)).collect()
    seen = {}
    for row in top:
        seen.setdefault(row.semester, []).append(row.day)
    assert all(len(v) == len(set(v)) for v in seen.values())


def expected_count(v):
    """The count rule written out plainly."""
    if v is None:
        return None
    s = _strip(v)
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(s)
    return n if -2**31 <= n < 2**31 else None


def expected_field_count(line):
    return len(line.rstrip(",").split(","))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+- \t\r.a", max_size=12),
                          st.integers(-2**33, 2**33).map(str)), min_size=1, max_size=40))
def test_count_matches_rule(spark, values):
    from termtally.functions.text import count_of
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.c for r in df.select("i", count_of("v").alias("c")).orderBy("i").collect()]
    assert got == [expected_count(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\r ', max_size=12), min_size=1, max_size=40))
def test_field_count_matches_rule(spark, lines):
    from termtally.functions.text import field_count
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r.c for r in df.select("i", field_count("v").alias("c")).orderBy("i").collect()]
    assert got == [expected_field_count(v) for v in lines]


TEXT = st.text(alphabet="ab_AB /\t\r\n\u000b\f -", max_size=10)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_text_rules_match_plain_python(spark, values):
    from termtally.functions.text import building_of, compacted, room_of
    ws = " \t\n\u000b\f\r"
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", building_of("v").alias("b"), compacted("v").alias("c"),
                     room_of("v").alias("r")).orderBy("i").collect()
    for v, row in zip(values, rows):
        if v is None:
            assert (row.b, row.c, row.r) == (None, None, None)
            continue
        cut = next((i for i, ch in enumerate(v) if ch in ws), len(v))
        assert row.b == v[:cut]
        assert row.c == "".join(ch for ch in v if ch not in ws)
        assert row.r == _strip(v)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aArRkKnNuUwo ", max_size=9)),
                min_size=1, max_size=40))
def test_row_rules_match_plain_python(spark, values):
    from termtally.functions.rules import is_dept_located, is_located, is_scheduled
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", is_located("v").alias("a"), is_dept_located("v").alias("d"),
                     is_scheduled("v").alias("s")).orderBy("i").collect()
    for v, row in zip(values, rows):
        low = None if v is None else v.lower()
        unknown = low in ("unknwn", "unknown")
        assert row.a == (low is not None and not low.startswith("arr") and not unknown)
        assert row.d == (low is not None and "arr" not in low and not unknown)
        assert row.s == (low is not None and not low.startswith("unk") and low != "arr")
