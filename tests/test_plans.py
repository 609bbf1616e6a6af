"""Plan-level properties of every read-only job, and invariants between their results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesyard.__main__ import job_names
from salesyard.plans import jobs

# Jobs that store tables or run streams; their plans are covered by the load and stream tests.
WRITING = {"load_bronze", "load_silver", "refresh_warehouse", "upsert_silver_customers",
           "stream_sales_extracts", "streaming_monthly_sales", "quality_summary"}

READ_ONLY = [name for name in job_names() if name not in WRITING]

# Operators that would mean per-row Python, all-pairs work, or a join without keys.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_rows_or_keyless_joins(spark, data_root, name, capsys):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert not [op for op in FORBIDDEN if op in plan]


def test_parquet_scans_read_only_the_needed_columns(spark, data_root, capsys):
    df = jobs.sales_by_year(spark, os.path.join(data_root, "sf0.001"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    sales_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<sls_")]
    assert sales_scan and all("sls_ship_dt" not in line and "sls_due_dt" not in line for line in sales_scan)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_running_total_equals_all_dated_sales(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    running = jobs.monthly_running_sales(spark, base).orderBy(F.desc("date")).first()
    fact = jobs.fact_sales(spark, base)
    dated = fact.where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert running["running_total"] == dated
    assert sum(r["total_sales"] for r in jobs.sales_by_year(spark, base).collect()) == dated
    assert sum(r["total_sales"] for r in jobs.sales_by_month(spark, base).collect()) == dated


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_keeps_every_order_line(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = jobs.silver_sales(spark, base).count()
    fanout = jobs.check_join_fanout(spark, base).count()
    fact = jobs.fact_sales(spark, base).count()
    assert fact >= lines
    if fanout == 0:
        assert fact == lines
