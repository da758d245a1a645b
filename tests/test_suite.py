"""The suite writes the same report lines as the five jobs run one by one."""

import tempfile

from termtally.plans import report_jobs, suite


def test_suite_equals_single_jobs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="termtally-suite-") + "/s"
    got = sorted((r.report, r.line) for r in suite.report_suite_run(spark, sf0001, out).collect())
    single = tempfile.mkdtemp(prefix="termtally-single-")
    expected = []
    for name in suite.REPORTS:
        job = getattr(report_jobs, f"{name}_report")
        job(spark, sf0001, f"{single}/{name}")
        expected += [(name, r.value) for r in spark.read.text(f"{single}/{name}/report").collect()]
    assert got == sorted(expected)
    assert {name for name, _ in got} == set(suite.REPORTS)
