"""The command-line runner runs a job and prints or writes its result."""

import os

from pyspark.sql import SparkSession

from tillflow.__main__ import job_names, main


def test_cli_lists_jobs_and_writes_output(spark, small, scratch, capsys):
    assert "daily_sales" in job_names() and "silver_frame" not in job_names()
    main(["gold_total", small])
    assert "daily_sales_rows" in capsys.readouterr().out
    out = os.path.join(scratch, "gold_total")
    main(["gold_total", small, "--output", out])
    assert SparkSession.getActiveSession().read.parquet(out).count() == 1
