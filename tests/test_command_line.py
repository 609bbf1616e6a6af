"""The command line runs a job and writes or shows its result."""

from __future__ import annotations

import os

from salesyard.__main__ import job_names, main
from salesyard.plans import jobs
from tests.compare import spark_rows


def test_job_list_names_the_queries():
    names = job_names()
    assert {"customer_report", "sales_by_year", "refresh_warehouse", "quality_summary"} <= set(names)


def test_writes_the_job_result(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "by_year")
    assert main(["sales_by_year", base, "--output", out], spark=spark) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(jobs.sales_by_year(spark, base))


def test_shows_rows(spark, data_root, capsys):
    assert main(["countries", os.path.join(data_root, "sf0.001"), "--show", "3"], spark=spark) == 0
    assert "country" in capsys.readouterr().out
