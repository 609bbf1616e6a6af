"""Star queries on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesyard.functions.expressions import percent_of
from salesyard.operators import analytics, reports
from salesyard.operators.keys import Keyed
from salesyard.plans import jobs, loads

FACT = ("order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, due_date date, "
        "sales_amount int, quantity int, price int")


@pytest.fixture(scope="module")
def fact(spark):
    line = lambda order, product, customer, day, amount, quantity, price: (
        order, product, customer, day, None, None, amount, quantity, price)
    return spark.createDataFrame([
        line("A", 1, 1, dt.date(2022, 1, 5), 4000, 2, 2000), line("B", 1, 1, dt.date(2023, 1, 5), 1001, 1, 1001),
        line("C", 2, 2, dt.date(2023, 6, 1), 9000, 1, 9000), line("D", 2, None, dt.date(2023, 6, 2), 10, 1, 10),
        line("D", 3, 3, dt.date(2022, 6, 2), 10, 0, None), line("E", 3, 3, dt.date(2023, 6, 2), 20, 2, 10)], FACT)


@pytest.fixture(scope="module")
def products(spark):
    return Keyed(spark.createDataFrame([(1, "bike"), (2, "bell"), (3, "bike"), (4, "pump")],
                                       "product_key bigint, product_name string"), 4)


def test_key_measures(spark, fact, products):
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "customer_key bigint")
    got = {r[0]: r[1] for r in analytics.key_measures(fact, customers, products.df).collect()}
    assert got == {"Total Sales": 14041, "Items Sold": 7, "Avg Sell Price": 2404, "Total Orders": 5, "Total Products": 4,
                   "Total Customers": 5, "Customers Placed Orders": 3}


def test_customer_segments_leave_out_lines_without_customer(fact):
    got = {r.cust_segment: r.total_cust for r in analytics.customer_segments(fact).collect()}
    assert got == {"VIP": 1, "Regular": 1, "New": 1}


def test_product_yearly_performance_joins_products_of_one_name(fact, products):
    got = [tuple(r)[:4] + (r.difference_avg, r.prev_year_sales) for r in
           analytics.product_yearly_performance(fact, products).where("product_name = 'bike'").collect()]
    assert [(y, n, s, a) for y, n, s, a, *_ in got] == [(2022, "bike", 4010, 2515), (2023, "bike", 1021, 2515)]
    assert [x[5] for x in got] == [None, 4010]


@pytest.fixture(scope="module")
def odd_fact(spark, fact):
    """The lines above, one without order number and one without amount, of customers not in the dimension."""
    return fact.union(spark.createDataFrame([
        (None, 4, 4, dt.date(2023, 1, 1), None, None, 5, 1, 5), ("F", 4, 5, dt.date(2023, 2, 1), None, None, 0, None, None)], FACT))


def test_customer_report(spark, odd_fact):
    customers = Keyed(spark.createDataFrame([
        (1, "C1", "Ann", "Lee", dt.date(1980, 12, 31)), (2, "C2", None, "Ray", dt.date(2004, 6, 1)), (3, "C3", "Bo", None, None)],
        "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date"), 3)
    day = dt.date
    want = {
        (1, "C1", "Ann Lee", 44, "40-49", "VIP", day(2023, 1, 5), 12, 2, 5001, 3, 1, 12, 2500, 416),
        (2, "C2", " Ray", 20, "20-29", "New", day(2023, 6, 1), 7, 1, 9000, 1, 1, 0, 9000, 9000),
        (3, "C3", "Bo ", None, "50 and above", "Regular", day(2023, 6, 2), 7, 2, 30, 2, 1, 12, 15, 2),
        (None, None, " ", None, "50 and above", "New", day(2023, 6, 2), 7, 1, 10, 1, 1, 0, 10, 10),
        (4, None, " ", None, "50 and above", "New", day(2023, 1, 1), 12, 0, 5, 1, 1, 0, None, 5),
        (5, None, " ", None, "50 and above", "New", day(2023, 2, 1), 11, 1, 0, None, 1, 0, 0, 0)}
    assert {tuple(r) for r in reports.customer_report(odd_fact, customers).collect()} == want
    as_written = reports.customer_report(odd_fact, customers, as_written=True)
    assert "total_products" not in as_written.columns
    # The number of products stands where the months between first and last order belong.
    assert {tuple(r) for r in as_written.collect()} == {r[:11] + (r[11],) + r[13:] for r in want}


def test_product_report(spark, odd_fact):
    products = Keyed(spark.createDataFrame([(1, "bike", "Bikes", "Road", 900), (2, "bell", "Parts", None, 0)],
                                           "product_key bigint, product_name string, category string, subcategory string, cost int"), 2)
    day = dt.date
    assert {tuple(r) for r in reports.product_report(odd_fact, products).collect()} == {
        (1, "bike", "Bikes", "Road", 900, day(2023, 1, 5), 12, "Low-Performer", 12, 2, 5001, 3, 1, 1500.5, 2500, 416),
        (2, "bell", "Parts", None, 0, day(2023, 6, 2), 7, "Low-Performer", 0, 2, 9010, 2, 1, 4505.0, 4505, 9010),
        (3, None, None, None, None, day(2023, 6, 2), 7, "Low-Performer", 12, 2, 30, 2, 1, 10.0, 15, 2),
        (4, None, None, None, None, day(2023, 2, 1), 11, "Low-Performer", 1, 1, 5, 1, 2, 5.0, 5, 5)}


@pytest.mark.parametrize("part, total, want", [
    (123_449_997, 1_000_000_000, 12.34), (12_345, 100_000, 12.35), (-12_345, 100_000, -12.35), (1, 3, 33.33), (5, 0, None),
    (None, 5, None), (9 * 10**18, 9 * 10**18, 100.0)])
def test_percentages_round_once(spark, part, total, want):
    assert spark.range(1).select(percent_of(F.lit(part).cast("long"), F.lit(total).cast("long"))).first()[0] == want


def test_empty_drop_loads_nothing(spark, scratch):
    lines = spark.createDataFrame([], "extract string, line_no bigint, line string")
    got = loads.load_bronze(spark, lines, scratch).collect()
    assert len(got) == 6 and all(r.rows_loaded == r.rows_rejected == 0 for r in got)


def test_streams_read_folders_and_follow_replaced_inputs(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/extract_lines.parquet").where("extract LIKE 'crm/sales%'")
    for part in (lines, lines.where("line_no < 200")):
        part.repartition(3).write.mode("overwrite").parquet(f"{scratch}/extract_lines.parquet")
        want = jobs.parse_sales_extract(spark, scratch)
        assert jobs.stream_sales_extracts(spark, scratch).count() == want.count()
        months = jobs.streaming_monthly_sales(spark, scratch).agg(F.sum("order_lines")).first()[0]
        assert months <= want.count()


def test_unmatched_rows_agree_with_the_integrity_check(spark, data_root):
    base = f"{data_root}/odd"
    rows = jobs.unmatched_fact_rows(spark, base)
    assert rows.columns[-2:] == ["sls_prd_key", "sls_cust_id"]
    assert rows.count() == jobs.fact_sales(spark, base).where("product_key IS NULL OR customer_key IS NULL").count() > 0
    assert jobs.preview(spark, base).count() == 5
    assert {r.level for r in jobs.category_lists(spark, base).collect()} == {"category", "subcategory"}
