"""Sales stored by month and buyers of any period, on order lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from salesyard.operators import buyers
from salesyard.plans import monthly_sales
from tests.compare import normalized

D = dt.date
LINES = "sls_ord_num string, sls_order_dt date, sls_sales int"


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs}


def test_drops_touch_only_their_months(spark, scratch):
    old = spark.createDataFrame([("a", D(2023, 1, 5), 1), ("b", D(2023, 2, 1), None), ("c", None, 3)], LINES)
    new = spark.createDataFrame([("a", D(2023, 1, 5), 1), ("d", D(2023, 3, 1), 5)], LINES)
    assert monthly_sales.add_lines(spark, old, scratch, monthly_sales.BASE) == 0
    before = _files(scratch)
    for _ in range(2):
        assert monthly_sales.add_lines(spark, new, scratch, "new") == 1
        got = normalized(monthly_sales.months_of_drop(spark, scratch, 1).collect())
        assert got == normalized([(D(2023, 1, 1), 1, 1, 2), (D(2023, 2, 1), 1, 0, None), (D(2023, 3, 1), 0, 1, 5), (None, 1, 0, 3)])
    added = _files(scratch)
    assert before.items() <= added.items()
    assert {f.split("order_month=")[1][:7] for f in added.keys() - before.keys() if "order_month=" in f} == {"2023-01", "2023-03"}
    monthly_sales.add_lines(spark, new, scratch, "newest")
    assert _files(scratch).items() >= added.items()
    assert {r["rows_before"] for r in monthly_sales.months_of_drop(spark, scratch, 2).where("order_month = '2023-01-01'").collect()} == {2}


def test_date_ranges_read_only_their_months(spark, scratch):
    days = [D(2022, 1, 1) + dt.timedelta(n) for n in range(730)]
    monthly_sales.add_lines(spark, spark.createDataFrame([(str(d), d, 1) for d in days], LINES), scratch, monthly_sales.BASE)
    some = monthly_sales.read_lines(spark, scratch, D(2022, 12, 30), D(2023, 1, 15))
    assert sorted(r[0] for r in some.select("sls_order_dt").collect()) == [d for d in days if D(2022, 12, 30) <= d <= D(2023, 1, 15)]
    read = {r[0].split("order_month=")[1][:7] for r in some.select(F.input_file_name()).distinct().collect()}
    assert read == {"2022-12", "2023-01"}
    scan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in scan


def test_buyers_of_every_period_are_within_five_percent(spark):
    rnd = random.Random(8)
    first = D(2022, 1, 1)
    rows = [(rnd.choice([0, 1, 1, 2]) * 40 + rnd.randint(0, 400), rnd.randint(1, 3000)) for _ in range(20_000)]
    rows = [(day, c) for day, c in rows if day % 17] + [(900, 1)] * 3
    fact = spark.createDataFrame([(first + dt.timedelta(d), c) for d, c in rows] + [(None, 1), (first, None)],
                                 "order_date date, customer_key bigint")
    daily = buyers.daily_buyers(fact).cache()
    got = {r["day"]: (r["buyers_7"], r["buyers_30"], r["buyers_365"]) for r in buyers.active_buyers(daily, (30, 7, 365)).collect()}
    assert set(got) == {first + dt.timedelta(d) for d, _ in rows}
    for day, estimates in got.items():
        at = (day - first).days
        for period, estimate in zip((7, 30, 365), estimates, strict=True):
            exact = len({c for d, c in rows if at - period < d <= at})
            assert abs(estimate - exact) <= 0.05 * exact
    exact = len({c for d, c in rows if 10 <= d <= 99})
    assert abs(buyers.buyers_between(daily, first + dt.timedelta(10), first + dt.timedelta(99)).first()[0] - exact) <= 0.05 * exact
    assert buyers.active_buyers(buyers.daily_buyers(fact.where("false"))).count() == 0
