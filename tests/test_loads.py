"""Layer loads, publication, failure handling, resume, upsert and streaming."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.operators import cleanse
from salesyard.plans import jobs, loads, storage, upsert
from salesyard.plans.quality_run import all_checks, flagged_lines, quality_summary
from salesyard.sources.bronze import BRONZE_SCHEMAS, BRONZE_TABLES, read_bronze, read_bronze_tables, table_path
from salesyard.sources.extracts import classify_lines, quarantine, typed_rows
from salesyard.streaming import sales_stream
from tests.compare import normalized, spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def _lines(spark, base):
    return spark.read.parquet(table_path(base, "extract_lines"))


def test_load_bronze_counts_publishes_and_replaces(spark, base, scratch):
    lines = _lines(spark, base)
    first = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"])
             for r in loads.load_bronze(spark, lines, scratch).collect()}
    classified = classify_lines(lines)
    for t in BRONZE_TABLES:
        good = typed_rows(classified, t).count()
        bad = classified.where((F.col("table_name") == t) & F.col("reason").isNotNull()).count()
        assert first[t] == (good, bad)
    stored = storage.read_published(spark, scratch, "bronze.crm_sales_details")
    assert normalized(stored.collect()) == spark_rows(typed_rows(classified, "crm_sales_details", False))
    assert storage.read_published(spark, scratch, "bronze._quarantine").count() == quarantine(classified).count()
    before = storage.published(spark, scratch)
    loads.load_bronze(spark, lines, scratch)
    after = storage.published(spark, scratch)
    assert before.keys() == after.keys() and all(before[k] != after[k] for k in before)
    assert storage.read_published(spark, scratch, "bronze.crm_sales_details").count() == stored.count()
    log = storage.read_load_log(spark, scratch)
    assert log.where("status = 'loaded'").count() == 2 * 7


def test_failed_load_keeps_previous_tables_and_raises(spark, base, scratch):
    bronze = read_bronze_tables(spark, base)
    summary, _ = loads.load_silver(spark, bronze, scratch)
    assert {r["table_name"] for r in summary.collect()} == set(BRONZE_TABLES)
    published = storage.published(spark, scratch)
    broken = dict(bronze)
    # A made-up failure: every sales row raises while the silver table is written.
    broken["crm_sales_details"] = bronze["crm_sales_details"].withColumn(
        "sls_sales", F.raise_error(F.lit("simulated load failure")).cast("int"))
    with pytest.raises(Exception):
        loads.load_silver(spark, broken, scratch)
    assert storage.published(spark, scratch) == published
    assert storage.read_published(spark, scratch, "silver.crm_sales_details").count() == \
        bronze["crm_sales_details"].count()
    assert storage.read_load_log(spark, scratch).where("status = 'failed'").count() == 1


def test_stopped_refresh_resumes_to_the_same_relations(spark, base, scratch, tmp_path):
    bronze = read_bronze_tables(spark, base)
    clean_root = str(tmp_path / "clean")
    expected = {r["relation"]: r["row_count"] for r in loads.refresh_warehouse(spark, bronze, clean_root).collect()}
    broken = dict(bronze)
    # A made-up stop in the middle of the silver layer.
    broken["crm_sales_details"] = bronze["crm_sales_details"].withColumn(
        "sls_sales", F.raise_error(F.lit("simulated stop")).cast("int"))
    with pytest.raises(Exception):
        loads.refresh_warehouse(spark, broken, scratch)
    inputs = f"{loads.DEFAULT_AS_OF} "
    (stopped,) = loads.unfinished_runs(spark, scratch, inputs)
    assert loads.unfinished_runs(spark, scratch, "other inputs") == []
    got = {r["relation"]: r["row_count"] for r in loads.refresh_warehouse(spark, bronze, scratch).collect()}
    assert got == expected
    assert loads.unfinished_runs(spark, scratch, inputs) == []
    for rel in ["gold.fact_sales", "gold.dim_customers", "gold.report_products"]:
        a = storage.read_published(spark, scratch, rel)
        b = storage.read_published(spark, clean_root, rel)
        assert spark_rows(a) == spark_rows(b)
    log = storage.read_load_log(spark, scratch)
    kept = {r["relation"] for r in log.where(f"run_id = '{stopped}' AND status = 'loaded'").collect()}
    assert kept and kept == {r["relation"] for r in log.where("status = 'resumed'").collect()}
    stamps = [storage.read_published(spark, scratch, f"silver.{t}").select("dwh_create_date") for t in BRONZE_TABLES]
    assert reduce(DataFrame.union, stamps).distinct().count() == 1


def test_changed_inputs_are_not_resumed(spark, base, scratch):
    bronze = read_bronze_tables(spark, base)
    # A made-up stop after the customers were written.
    broken = bronze | {"crm_sales_details": bronze["crm_sales_details"].withColumn(
        "sls_sales", F.raise_error(F.lit("simulated stop")).cast("int"))}
    with pytest.raises(Exception):
        loads.refresh_warehouse(spark, broken, scratch, inputs="first")
    fewer = bronze | {"crm_cust_info": bronze["crm_cust_info"].where("cst_id % 2 = 0")}
    got = {r["relation"]: r["row_count"] for r in loads.refresh_warehouse(spark, fewer, scratch, inputs="second").collect()}
    assert got["silver.crm_cust_info"] == cleanse.silver_customers(fewer["crm_cust_info"]).count()
    assert len(loads.unfinished_runs(spark, scratch, f"{loads.DEFAULT_AS_OF} first")) == 1


def test_newest_publication_counts_when_the_clock_goes_back(spark, scratch, monkeypatch):
    clock = iter([dt.datetime(2024, 10, 27, 2, 59), dt.datetime(2024, 10, 27, 2, 1)])
    monkeypatch.setattr(storage._dt, "datetime", type("Clock", (), {"now": staticmethod(lambda: next(clock))}))
    storage.publish(spark, scratch, "b", {"t": "older"})
    storage.publish(spark, scratch, "a", {"t": "newer"})
    assert storage.published(spark, scratch) == {"t": "newer"}


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, base, scratch, tmp_path):
    bronze = read_bronze(spark, base, "crm_cust_info")
    extract = typed_rows(classify_lines(_lines(spark, base)), "crm_cust_info", keep_position=False)
    full = spark_rows(cleanse.silver_customers(bronze.unionByName(extract)).drop("dwh_create_date"))
    target, other = f"{scratch}/customers", str(tmp_path / "reverse")
    assert upsert.read_customers(spark, target).count() == 0
    for rows in (bronze, extract):
        upsert.merge_customers(spark, rows, target)
    assert spark_rows(upsert.read_customers(spark, target)) == full
    for rows in (extract, bronze, extract):
        upsert.merge_customers(spark, rows, other, compact_above=2)
    assert len(upsert.visible_parts(spark, other)) == 1
    upsert.merge_customers(spark, extract, other, compact_above=2)
    assert spark_rows(upsert.read_customers(spark, other)) == full


def test_small_or_stopped_merges_leave_the_rest_alone(spark, base, scratch, monkeypatch):
    bronze = read_bronze(spark, base, "crm_cust_info")
    upsert.merge_customers(spark, bronze, scratch)
    (first,) = upsert.visible_parts(spark, scratch)
    before = spark_rows(upsert.read_customers(spark, scratch))
    few = bronze.where("cst_id IS NOT NULL").limit(3)
    upsert.merge_customers(spark, few, scratch)
    (added,) = set(upsert.visible_parts(spark, scratch)) - {first}
    assert spark.read.parquet(f"{scratch}/parts/{added}").count() <= 3
    # A made-up stop between writing the rows and committing them.
    monkeypatch.setattr(upsert.SparkSession, "createDataFrame", lambda *a, **b: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        upsert.merge_customers(spark, bronze.withColumn("cst_id", -F.col("cst_id")), scratch)
    monkeypatch.undo()
    assert spark_rows(upsert.read_customers(spark, scratch)) == before


def _split_lines(spark, base, folder, parts):
    lines = _lines(spark, base)
    files = sorted(r[0] for r in lines.select("extract").distinct().collect())
    groups = [files[i::parts] for i in range(parts)]
    paths = []
    for i, group in enumerate(groups):
        path = os.path.join(folder, f"drop_{i:02d}")
        lines.where(F.col("extract").isin(group)).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.startswith("part-") and f.endswith(".parquet")]
        paths.append(os.path.join(path, part[0]))
    return paths


def test_stream_restart_lands_every_line_once(spark, base, scratch, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    staging = str(tmp_path / "staged")
    drops = _split_lines(spark, base, staging, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # First run sees one drop, the restarted run sees the rest.
    os.rename(drops[0], os.path.join(source, "a.parquet"))
    sales_stream.ingest_sales_lines(spark, source, out, ckpt, files_per_batch=1)
    for i, d in enumerate(drops[1:]):
        os.rename(d, os.path.join(source, f"b{i}.parquet"))
    sales_stream.ingest_sales_lines(spark, source, out, ckpt, files_per_batch=1)
    sales_stream.ingest_sales_lines(spark, source, out, ckpt, files_per_batch=1)
    got = spark_rows(sales_stream.read_ingested(spark, out))
    expected = spark_rows(sales_stream.cleansed_lines(classify_lines(_lines(spark, base))
                                                      .where(F.col("extract").startswith("crm/sales_details"))))
    assert got == expected


def test_monthly_stream_equals_batch_totals(spark, base, scratch, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)
    drops = _split_lines(spark, base, str(tmp_path / "staged"), 2)
    out, ckpt = f"{scratch}/monthly", f"{scratch}/ckpt"
    os.rename(drops[0], os.path.join(source, "a.parquet"))
    sales_stream.run_monthly_sales(spark, source, out, ckpt)
    os.rename(drops[1], os.path.join(source, "b.parquet"))
    sales_stream.run_monthly_sales(spark, source, out, ckpt)
    batch = sales_stream.monthly_sales_stream(_lines(spark, base).where(F.col("extract").startswith("crm/")))
    assert spark_rows(sales_stream.read_monthly_sales(spark, out)) == spark_rows(batch)


def test_quality_summary_counts_what_each_check_returns(spark, base, scratch):
    """Each check on its own, over all rows, against the summary made from the flagged lines."""
    summary = {r["check_name"]: (r["flagged"], r["passed"])
               for r in quality_summary(spark, read_bronze_tables(spark, base), scratch).collect()}
    sums = {"check_sales_nulls": "null_rows", "check_int_dates": "occurrences", "check_sales_orphans": "occurrences",
            "check_erp_orphans": "occurrences"}
    assert len(summary) == 12
    for name, got in summary.items():
        rows = getattr(jobs, name)(spark, base).collect()
        if name == "check_star_integrity":
            flagged = next(r["fact_rows"] for r in rows if r["kind"] == "either")
        else:
            flagged = sum(r[sums[name]] for r in rows) if name in sums else len(rows)
            kept = storage.read_published(spark, scratch, f"quality.{name}")
            assert spark_rows(kept) == normalized([tuple(r[c] for c in kept.columns) for r in rows])
        assert got == (flagged, flagged == 0), name


def test_quality_summary_of_worked_rows(spark, scratch):
    tables = {
        "crm_sales_details": [("S1", "BK-1", 1, 20230101, 20230102, 20230103, 10, 1, 10),  # clean
                              ("S2", "BK-1 ", 7, 0, None, 20230103, 10, 2, 10),
                              (None, None, 1, 20230101, 20230230, 20230103, -10, 1, -10),
                              ("S3", "OLD-1", 2, 20230101, 20230102, 20230103, 10, 1, 10)],
        "crm_cust_info": [(1, "C1", " Ann", "Lee", "M", "F", None), (2, "C2", "Bo", "Ek", "M", "M", None)],
        "crm_prd_info": [(1, "AB-CD-BK-1", "Bike", 5, "M", None, None), (2, "AB-CD-OLD-1", "Old", 5, "M", None, None)],
        "erp_cust_az12": [("C1", dt.date(2030, 1, 1), "F"), ("C9", None, "F")],
        "erp_loc_a101": [("C-2", "DE"), ("C-2", "FR")], "erp_px_cat_g1v2": [("AB_CD", "Bikes", "Road", "Yes")]}
    bronze = {t: spark.createDataFrame(rows, BRONZE_SCHEMAS[t]) for t, rows in tables.items()}
    summary = {r["check_name"]: r["flagged"] for r in quality_summary(spark, bronze, scratch).collect()}
    assert summary == {
        "check_customer_ids": 0, "check_product_ids": 0, "check_name_whitespace": 2, "check_sales_nulls": 3,
        "check_product_dates": 0, "check_int_dates": 2, "check_future_birthdates": 1, "check_amount_rule": 1,
        "check_sales_orphans": 2, "check_erp_orphans": 1, "check_join_fanout": 1, "check_star_integrity": 2}
    rules = {r["sls_ord_num"]: r["rules"] for r in storage.read_published(spark, scratch, "quality.order_lines").collect()}
    assert rules == {
        "S2": ["missing sls_ship_dt", "impossible sls_order_dt", "wrong amount", "padded product key", "unknown product",
               "unknown customer", "no product in the star", "no customer in the star"],
        None: ["missing sls_ord_num", "missing sls_prd_key", "impossible sls_ship_dt", "no product in the star"]}


def test_checks_read_the_flagged_lines_only(spark, base, capsys):
    bronze = read_bronze_tables(spark, base)
    flagged_lines(bronze).explain()
    assert capsys.readouterr().out.count("crm_sales_details.parquet") == 1
    stored = spark.createDataFrame([], flagged_lines(bronze).schema)
    for df, _ in all_checks(bronze, lines=stored).values():
        df.explain()
    assert "crm_sales_details.parquet" not in capsys.readouterr().out


def test_views_answer_sql_like_the_jobs(spark, base):
    from salesyard.plans.warehouse import register_views
    names = register_views(spark, base)
    assert {"fact_sales", "dim_customers", "dim_products", "silver_sales"} <= set(names)
    by_sql = spark.sql("""
        SELECT year(order_date) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
               count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY year(order_date)""")
    assert spark_rows(by_sql) == spark_rows(jobs.sales_by_year(spark, base))
    joined = spark.sql("""
        SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category""")
    assert spark_rows(joined) == spark_rows(jobs.revenue_by_category(spark, base))


def test_published_relations_become_views(spark, base, scratch):
    loads.refresh_warehouse(spark, read_bronze_tables(spark, base), scratch)
    names = storage.register_published_views(spark, scratch)
    assert "gold_fact_sales" in names and "silver_crm_cust_info" in names
    assert spark.sql("SELECT count(*) FROM gold_fact_sales").first()[0] == \
        storage.read_published(spark, scratch, "gold.fact_sales").count()


def _write_extract_files(spark, base, folder):
    """Writes every stored extract line back into its CSV file under ``folder``."""
    rows = _lines(spark, base).orderBy("extract", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r["extract"], []).append(r["line"])
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_files_land_like_stored_lines(spark, data_root, folder, scratch, tmp_path):
    base = os.path.join(data_root, folder)
    source = str(tmp_path / "extracts")
    _write_extract_files(spark, base, source)
    from_files = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"])
                  for r in loads.load_bronze_from_files(spark, source, scratch).collect()}
    lines_root = str(tmp_path / "from_lines")
    from_lines = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"])
                  for r in loads.load_bronze(spark, _lines(spark, base), lines_root).collect()}
    assert from_files == from_lines
    for t in BRONZE_TABLES:
        a = storage.read_published(spark, scratch, f"bronze.{t}")
        b = storage.read_published(spark, lines_root, f"bronze.{t}")
        assert spark_rows(a) == spark_rows(b)
    qa = storage.read_published(spark, scratch, "bronze._quarantine").select("extract", "reason")
    qb = storage.read_published(spark, lines_root, "bronze._quarantine").select("extract", "reason")
    assert spark_rows(qa) == spark_rows(qb)
