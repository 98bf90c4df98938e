"""The command-line runner lists and runs jobs."""

import os
import tempfile

from spendlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names()
    assert "monthly_department_spend" in listed and "forecast_run" in listed


def test_runs_a_job_to_csv(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="spendlens-cli-"), "top")
    assert main(["top_department", small_dir, "--out", out, "--format", "csv"]) == 0
    assert "1 rows written" in capsys.readouterr().out
