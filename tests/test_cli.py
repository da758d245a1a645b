"""The command line runs a job and saves its result."""

import glob
import os
import tempfile

from termtally.__main__ import main


def test_runs_a_job(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="termtally-cli-"), "result")
    assert main(["buildings_in_capacity_band", sf0001, out]) == 0
    assert glob.glob(out + "/*.parquet")
    assert spark.read.parquet(out).columns == ["semester", "building_count"]
