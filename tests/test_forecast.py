"""The forecast covers every 2024 course total and beats the baseline."""

import glob
import json
import tempfile

from termtally.plans import forecast, reports
from tests.oracle import duck


def test_forecast_beats_last_year(spark, sf001):
    out = tempfile.mkdtemp(prefix="termtally-fc-") + "/f"
    pred = {(r.semester, r.course): r.predicted for r in
            forecast.enrollment_forecast(spark, sf001, out).collect()}
    con = duck(sf001)
    totals = con.sql(reports.COURSE_ENROLLMENT_SQL).fetchall()
    actual = {(s, c): t for s, c, t in totals if s[-4:] == "2024"}
    assert set(pred) == set(actual)
    history = {(s[:-4], int(s[-4:]), c): t for s, c, t in totals if s[-4:].isdigit()}
    base = {k: history.get((k[0][:-4], 2023, k[1]), 0) for k in actual}
    mae = sum(abs(actual[k] - pred[k]) for k in actual) / len(actual)
    base_mae = sum(abs(actual[k] - base[k]) for k in actual) / len(actual)
    assert mae <= base_mae
    metrics = json.loads(open(glob.glob(out + "/metrics/*.json")[0]).read())
    assert abs(metrics["baseline_mae"] - base_mae) < 1e-6
    assert abs(metrics["forecast_mae"] - mae) < 1e-6
