"""The command-line runner and its job table."""

import os

from ledgerloom.__main__ import main
from ledgerloom.jobs import JOBS
from ledgerloom.session import run_dir


def test_every_job_is_callable():
    assert all(callable(f) for f in JOBS.values()) and len(JOBS) >= 70


def test_runs_a_job_and_writes_it(spark, sf001):
    out = os.path.join(run_dir(spark, "test_cli"), "top")
    assert main(["top_sold_stocks", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["top_products", sf001, "--show", "3"]) == 0
