"""Stored jobs run again after their input files changed: one warehouse per source folder, always up to date.

The extract lines are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesyard.plans import jobs, storage, upsert
from salesyard.sources.bronze import BRONZE_SCHEMAS, table_path
from tests.compare import spark_rows

SALES = "SO{0},BK-{0},1,20230105,20230107,20230110,{1},1,{1}"
LINES = "extract string, line_no bigint, line string"


def _extract(name, lines):
    return [(f"{name}.csv", i, line) for i, line in enumerate(["header", *lines], 1)]


def _write(df, path, as_file):
    """Stores ``df`` as a folder of Parquet files or as one file."""
    df.coalesce(1).write.mode("overwrite").parquet(path + ".folder" if as_file else path)
    if as_file:
        (part,) = [f for f in os.listdir(path + ".folder") if f.endswith(".parquet") and f.startswith("part-")]
        os.replace(os.path.join(path + ".folder", part), path)


@pytest.fixture
def source(spark, tmp_path, request):
    """A source folder with one customer, one product and one order line, and a function that stores extract lines."""
    base, as_file = str(tmp_path / "bronze"), getattr(request, "param", True)
    rows = {"crm_cust_info": [(1, "CU1", "Ann", "Lee", "M", "F", None)], "crm_prd_info": [(1, "AB-CD-BK-1", "Bike", 5, "M", None, None)],
            "crm_sales_details": [("SO0", "BK-1", 1, 20230101, 20230102, 20230103, 10, 1, 10)],
            "erp_cust_az12": [("NASCU1", None, "F")], "erp_loc_a101": [("CU-1", "DE")], "erp_px_cat_g1v2": [("AB_CD", "Bikes", "Road", "Yes")]}
    os.makedirs(base)
    for name, schema in BRONZE_SCHEMAS.items():
        _write(spark.createDataFrame(rows[name], schema), table_path(base, name), as_file)

    def deliver(lines):
        _write(spark.createDataFrame(lines, LINES), table_path(base, "extract_lines"), as_file)

    return base, deliver


def _totals(df):
    return {r["relation"]: (r["row_count"], r["total_sales"]) for r in df.collect()}


def test_loads_replace_what_readers_see(spark, source):
    base, deliver = source
    root = storage.root_for(spark, base, "warehouse")
    for amounts in ([7, 8, 9], [5]):
        deliver(_extract("crm/sales_details_1", [SALES.format(1, a) for a in amounts]))
        jobs.load_bronze(spark, base).collect()
        stored = storage.read_published(spark, root, "bronze.crm_sales_details")
        assert sorted(r["sls_sales"] for r in stored.collect()) == sorted(amounts)
    jobs.load_silver(spark, base)
    assert storage.read_published(spark, root, "silver.crm_sales_details").count() == 1
    jobs.refresh_warehouse(spark, base).collect()
    assert storage.read_published(spark, root, "gold.fact_sales").first()["sales_amount"] == 10


def test_changes_of_a_drop_are_listed_before_it_is_merged(spark, source):
    base, deliver = source
    deliver(_extract("crm/sales_details_1", ["SO0,BK-1,1,20230101,20230102,20230103,10,1,10", SALES.format(1, 7)])
            + _extract("erp/LOC_A101_1", ["CU1,FR"]) + _extract("crm/cust_info_1", ["1,CU1,Eva,Lee,M,F,2023-01-01", "2,CU2,Bo,Ek,S,M,"]))
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.compare_extract_drop(spark, base).collect()}
    assert got == {"crm_cust_info": (1, 2, 1), "crm_prd_info": (1, 0, 0), "crm_sales_details": (1, 2, 0),
                   "erp_cust_az12": (1, 0, 0), "erp_loc_a101": (1, 1, 1), "erp_px_cat_g1v2": (1, 0, 0)}
    changes = storage.read_published(spark, storage.root_for(spark, base, "drop-changes"), "changes.erp_loc_a101")
    assert sorted(map(tuple, changes.collect())) == [("CU1", "DE", -1), ("CU1", "FR", 1)]


def test_every_drop_counts_once(spark, source):
    base, deliver = source
    root = storage.root_for(spark, base, "warehouse")
    first = _extract("crm/sales_details_1", [SALES.format(1, 7), "broken"]) + _extract("erp/LOC_A101_1", ["CU1,FR"])
    second = _extract("crm/sales_details_2", [SALES.format(1, 20)]) + _extract("erp/LOC_A101_2", ["CU-1,IT"])
    deliver(first)
    assert _totals(jobs.apply_extract_drop(spark, base))["gold.fact_sales"] == (2, 17)
    deliver(second)
    for _ in range(2):
        assert _totals(jobs.apply_extract_drop(spark, base))["gold.fact_sales"] == (3, 37)
        assert [r["country"] for r in storage.read_published(spark, root, "gold.dim_customers").collect()] == ["IT"]
    assert storage.read_published(spark, root, "raw._quarantine").count() == 1
    # The second extract comes again with another line in place of its own.
    deliver(_extract("crm/sales_details_2", [SALES.format(1, 30)]))
    assert _totals(jobs.apply_extract_drop(spark, base))["gold.fact_sales"] == (3, 47)


def test_upsert_writes_only_the_changed_input(spark, source):
    base, deliver = source
    target = storage.root_for(spark, base, "upsert") + "/silver_customers"
    deliver(_extract("crm/cust_info_1", ["1,CU1,Eva,Lee,M,F,2023-01-01", "2,CU2,Bo,Ek,S,M,2023-01-01"]))
    assert {r["cst_firstname"] for r in jobs.upsert_silver_customers(spark, base).collect()} == {"Eva", "Bo"}
    parts = set(upsert.visible_parts(spark, target))
    jobs.upsert_silver_customers(spark, base)
    assert set(upsert.visible_parts(spark, target)) == parts
    deliver(_extract("crm/cust_info_1", ["2,CU2,Kim,Ek,S,M,2023-01-01"]))
    assert {r["cst_firstname"] for r in jobs.upsert_silver_customers(spark, base).collect()} == {"Ann", "Kim"}
    assert len(parts - set(upsert.visible_parts(spark, target))) == 1


@pytest.mark.parametrize("source", [True, False], ids=["file", "folder"], indirect=True)
def test_streams_start_anew_when_a_read_file_changed(spark, source):
    base, deliver = source
    for amounts in ([7, 8], [5]):
        deliver(_extract("crm/sales_details_1", [SALES.format(1, a) for a in amounts]))
        for _ in range(2):
            assert sorted(r["sls_sales"] for r in jobs.stream_sales_extracts(spark, base).collect()) == sorted(amounts)
            (month,) = jobs.streaming_monthly_sales(spark, base).collect()
            assert (month["total_sales"], month["order_lines"]) == (sum(amounts), len(amounts))


def test_streams_read_only_files_that_were_added(spark, tmp_path):
    base = str(tmp_path)
    path = table_path(base, "extract_lines")
    read = []
    for n in (1, 2):
        lines = spark.createDataFrame(_extract(f"crm/sales_details_{n}", [SALES.format(n, 10 * n)]), LINES)
        lines.coalesce(1).write.mode("append").parquet(path)
        got = jobs.stream_sales_extracts(spark, base)
        assert spark_rows(got, ["extract", "sls_sales"]) == [(f"crm/sales_details_{i}.csv", 10 * i) for i in range(1, n + 1)]
        assert {r["total_sales"] for r in jobs.streaming_monthly_sales(spark, base).collect()} == {sum(10 * i for i in range(1, n + 1))}
        state = storage.state_folder(spark, storage.root_for(spark, base, "stream-lines"), path)
        batches = spark.read.option("basePath", f"{state}/out/lines").parquet(f"{state}/out/lines")
        read.append({r["batch"]: r["n"] for r in batches.groupBy("batch").agg(F.count("*").alias("n")).collect()})
    assert read == [{0: 1}, {0: 1, 1: 1}]
