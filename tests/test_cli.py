"""The command-line runner lists jobs and runs one into an output folder."""

from __future__ import annotations

import os

from compare import data_root
from lakeops.__main__ import _jobs, main
from lakeops.session import new_work_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "expected_arrivals" in listed and "tree_listing" in listed and len(_jobs()) >= 90


def test_runs_a_job_into_a_folder(spark):
    out = new_work_dir(spark, "cli_out")
    assert main(["check_summary", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
