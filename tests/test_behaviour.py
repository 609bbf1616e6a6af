"""Buying-behaviour queries on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from salesyard.operators import behaviour, gold
from salesyard.operators.keys import Keyed
from salesyard.plans import loads

D = dt.date


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        ("A", 1, 1, D(2022, 1, 5), 10, 1), ("A", 2, 1, D(2022, 1, 4), 5, 2), ("B", 1, 1, D(2022, 1, 5), None, 1),
        ("C", 2, 1, D(2022, 3, 1), 7, None), ("C", 2, 2, D(2022, 3, 1), 20, 1), ("E", None, None, None, 1, 1),
        ("F", 1, 3, D(2022, 1, 31), 3, 1), (None, 1, 3, D(2022, 2, 1), 4, 1)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int")


def test_order_history_runs_over_months(fact):
    got = sorted((tuple(r) for r in behaviour.customer_order_history(fact).collect()), key=lambda r: (r[0], r[3]))
    assert got == [(1, "A", D(2022, 1, 4), 1, None, 15, 15), (1, "B", D(2022, 1, 5), 2, 1, 0, 15),
                   (1, "C", D(2022, 3, 1), 3, 55, 7, 22), (2, "C", D(2022, 3, 1), 1, None, 20, 20),
                   (3, "F", D(2022, 1, 31), 1, None, 3, 3)]


def test_retention_counts_each_cohort(fact):
    got = sorted(tuple(r) for r in behaviour.customer_retention(fact).collect())
    assert got == [(D(2022, 1, 1), 0, 2, 2, 18), (D(2022, 1, 1), 1, 2, 1, 4), (D(2022, 1, 1), 2, 2, 1, 7),
                   (D(2022, 3, 1), 0, 1, 1, 20)]


def test_cube_tells_subtotals_from_missing_values(spark, fact):
    customers = Keyed(spark.createDataFrame([(1, "FR"), (2, None), (3, "FR")], "customer_key bigint, country string"), 3)
    products = Keyed(spark.createDataFrame([(1, "bikes"), (2, "care")], "product_key bigint, category string"), 2)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in behaviour.sales_cube(fact, customers, products).collect()}
    assert got[None, None, None, True, True, True] == (50, 8, 5, 3)
    assert got[None, None, None, False, False, False] == (1, 1, 1, 0)
    assert got[None, None, None, True, False, True] == (21, 2, 2, 1)
    assert got[2022, "FR", "bikes", False, False, False] == (17, 4, 3, 2)
    assert got[2022, None, None, False, True, True] == (49, 7, 4, 3)


def test_profit_uses_the_version_of_the_day(spark):
    sales = spark.createDataFrame([
        ("P", D(2022, 1, 5), 100, 2), ("P", D(2022, 1, 5), 100, 2), ("P", D(2022, 6, 1), 100, 1), ("P", D(2022, 6, 1), None, 1),
        ("P", D(2021, 1, 1), 50, 1), (None, D(2022, 1, 1), 9, 1), ("P", None, 9, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([
        (1, "P", 10, D(2022, 1, 1), D(2022, 5, 31)), (2, "P", 30, D(2022, 6, 1), None), (3, "P", 20, D(2022, 6, 1), None)],
        "prd_id bigint, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    got = {tuple(r) for r in behaviour.product_profit(sales, products).collect()}
    assert got == {(2022, "P", 300, 160 + 80, 1), (2021, "P", 50, None, 1), (2022, None, 9, None, 1)}


def test_pairs_count_each_order_once(spark):
    sales = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("2", "c"), ("3", "c"),
                                   ("4", "a"), (None, "a"), (None, "b"), ("4", "unknown"), ("4", None)],
                                  "sls_ord_num string, sls_prd_key string")
    products = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "prd_key string")
    got = {tuple(r) for r in behaviour.products_bought_together(sales, products).collect()}
    assert got == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 2, 4 / 6), ("b", "c", 1, 2, 2, 1.0)}


def test_pairs_are_found_in_more_tasks_when_there_are_more_lines(spark, capsys):
    sales = spark.range(400).selectExpr("string(id div 4) sls_ord_num", "string(id % 4) sls_prd_key")
    products = spark.range(4).selectExpr("string(id) prd_key")
    few = behaviour.products_bought_together(sales, products)
    many = behaviour.products_bought_together(sales, products, lines_per_task=10)
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 6
    capsys.readouterr()
    many.explain()
    assert re.search(r"hashpartitioning\(order_number#\d+, 40\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_product_sales_equal_the_fact_without_customers(spark):
    day = D(2022, 1, 1)
    sales = spark.createDataFrame([(o, "P", c, day, day, day, 5, 1, 5) for o, c in
                                   [("A", 1), ("B", 2), ("B", 2), ("C", None), ("D", 9)]],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
                                  "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    products = Keyed(spark.createDataFrame([(1, "P")], "product_key bigint, product_number string"), 1)
    customers = Keyed(spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None), (5, None)],
                                            "customer_key bigint, customer_id bigint"), 5)
    got = gold.product_sales(sales, products, gold.repeated_customers(customers))
    want = gold.fact_sales(sales, products, customers).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 7


def test_newer_lookup_rows_replace_the_same_cleansed_key(spark):
    schema = "cid string, bdate date, gen string"
    old = spark.createDataFrame([("NASx1", None, "old"), ("X2", None, "stays"), (None, None, "stays")], schema)
    new = spark.createDataFrame([("X1", None, "new"), ("X1", None, "new too"), (None, None, "new")], schema)
    got = sorted(r.gen for r in loads.merged_with_drop("erp_cust_az12", old, new).collect())
    assert got == ["new", "new", "new too", "stays", "stays"]
