"""Every warehouse query matches its DuckDB statement on the sample tables."""

from __future__ import annotations

import os

import pytest
from salesyard.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approximate_counts_are_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    exact = jobs.sales_measures(spark, base).first()
    approx = jobs.approx_sales_measures(spark, base).first()
    for name in ["total_sales", "items_sold", "avg_price", "order_lines"]:
        assert approx[name] == exact[name]
    assert abs(approx["approx_orders"] - exact["total_orders"]) <= 0.05 * exact["total_orders"]
    assert abs(approx["approx_customers"] - exact["customers_placed_orders"]) <= 0.05 * exact["customers_placed_orders"]

    by_year = {r["order_year"]: r for r in jobs.sales_by_year(spark, base).collect()}
    approx_years = {r["order_year"]: r for r in jobs.approx_sales_by_year(spark, base).collect()}
    assert set(approx_years) == set(by_year)
    for year, row in approx_years.items():
        want = by_year[year]
        assert (row["total_sales"], row["total_quantity"]) == (want["total_sales"], want["total_quantity"])
        assert abs(row["approx_customers"] - want["total_customers"]) <= 0.05 * want["total_customers"]
