"""Estimates stay within their stated error of the exact answers."""

import math

import pytest

from termtally.plans import approx
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_room_count_estimates(spark, folder):
    exact = {(s, d): n for s, d, n in duck(folder).sql(approx.EXACT_DEPARTMENT_ROOM_COUNTS_SQL).fetchall()}
    got = {(r.semester, r.department): r.room_count_estimate
           for r in approx.approx_department_room_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(1 <= got[k] <= 2 * exact[k] for k in exact)


def test_distinct_course_estimates(spark, folder):
    exact = dict(duck(folder).sql(approx.EXACT_DISTINCT_COURSES_SQL).fetchall())
    got = {r.semester: r.courses_estimate for r in approx.approx_distinct_courses(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.2 * exact[k] + 1 for k in exact)
    assert sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact) >= 0.95 * len(exact)


def test_enrollment_quantiles_within_rank_error(spark, folder):
    values = {}
    for sem, v in duck(folder).sql(approx.EXACT_ENROLLMENT_RANKS_SQL).fetchall():
        values.setdefault(sem, []).append(v)
    got = {r.semester: r for r in approx.approx_enrollment_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for sem, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[sem]
        assert row.sections == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_courses(spark, folder):
    rows = duck(folder).sql(approx.EXACT_HEAVY_COURSES_SQL).fetchall()
    got = {(r.semester, r.course): r.total_estimate for r in approx.approx_heavy_courses(spark, folder).collect()}
    for sem, course, total, t in rows:
        if total >= 0.01 * t:
            assert (sem, course) in got
        if (sem, course) in got:
            assert total >= 0.009 * t
            assert abs(got[(sem, course)] - total) <= 0.001 * t
