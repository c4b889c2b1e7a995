"""The command-line runner finds jobs by name and writes their results."""

from __future__ import annotations

import os

from steeped.__main__ import  main


def test_runs_a_job_and_writes_parquet(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "top")
    assert main(["top_ingredients", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
