"""Forecasts, purchase sequences, suggested keys and unusual amounts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from salesyard.operators import behaviour, forecast, lines, matching, repeat
from salesyard.operators.keys import Keyed

D = dt.date


def test_trend_and_season_go_on(spark):
    season = [0, 50, -30, 20, 80, 120, 90, -60, -80, 10, 40, 200]
    value = lambda m: 1000 + 15 * m + season[m % 12]
    month = lambda m: D(2020 + m // 12, m % 12 + 1, 9)
    rows = [(month(m), 1, value(m) // 2) for m in range(48)] + [(month(m), 1, value(m) - value(m) // 2) for m in range(48)]
    rows += [(month(m), 2, 7) for m in range(44, 48)] + [(D(2023, 12, 31), 3, None), (D(2024, 1, 1), 3, 999), (D(2024, 1, 1), 4, 1), (None, 1, 9)]
    fact = spark.createDataFrame(rows, "order_date date, product_key bigint, sales_amount int")
    products = Keyed(spark.createDataFrame([(1, "bikes"), (2, "care"), (4, "new")], "product_key bigint, category string"), 3)
    got = {}
    for r in forecast.sales_forecast(fact, products, D(2024, 1, 1)).collect():
        got.setdefault(r["category"], {})[r["month"]] = r["forecast_sales"]
    assert set(got) == {"bikes", "care", None} and all(len(v) == 12 for v in got.values())
    for m in range(48, 60):
        at = month(m).replace(day=1)
        assert got["bikes"][at] == pytest.approx(value(m), abs=1e-6 * value(m))
        assert got["care"][at] == pytest.approx(7) and got[None][at] == 0


def test_forecast_learns_a_changed_level():
    history = np.r_[np.full(36, 100.0), np.full(12, 300.0)]
    assert abs(forecast.continued(history, 1)[0] - 300) < 60
    for n in range(1, 40):
        assert np.isfinite(forecast.continued(np.arange(n) % 5 * 1.0, 12)).all()


def test_purchase_sequences_against_every_possible_one(spark):
    rnd = random.Random(9)
    rows = [(c, D(2023, 1, 1) + dt.timedelta(rnd.randint(0, 6)), rnd.randint(1, 4)) for c in range(40) for _ in range(rnd.randint(1, 6))]
    rows += [(50, D(2023, 1, 1) + dt.timedelta(n), p) for n in range(300) for p in (1, 2, 3)] * 2 + [(None, D(2023, 1, 1), 1), (60, None, 1), (61, D(2023, 1, 1), 9)]
    fact = spark.createDataFrame(rows, "customer_key bigint, order_date date, product_key bigint")
    names = {1: "a", 2: "b", 3: "a", 4: "c"}
    products = Keyed(spark.createDataFrame(list(names.items()), "product_key bigint, subcategory string"), 4)
    days = {}
    for c, day, p in rows:
        if c and day and p in names or c == 0 and day:
            days.setdefault(c, {}).setdefault(day, set()).add(names[p])

    def follows(history, sequence):
        at = iter(sorted(history))
        return all(any(item in history[day] for day in at) for item in sequence)

    least = max(2, -(-len(days) // 10))
    count = lambda s: sum(follows(h, s) for h in days.values())
    expected = {}
    for n in range(2, 8):
        for s in itertools.product("abc", repeat=n):
            if count(s) >= least:
                expected[s] = (count(s), count(s) / count(s[:-1]))
    got = {tuple(r["sequence"]): (r["customers"], r["confidence"]) for r in behaviour.purchase_sequences(fact, products, 0.1).collect()}
    assert got == expected and max(map(len, expected)) < 7


def test_typing_errors_find_their_key(spark):
    known = ["CU0012", "CU0013", "CU9900", "AB", "ab ", "", "Ü1"]
    keys = ["CU0012", "cu9900 ", "CU990", "CU99001", "CU9800", "CU0014", "CU9090", "Ab", "ü1", "ü", "far away", None, "CU990"]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = {r[0]: tuple(r)[1:] for r in matching.match_orphan_keys(frame(keys, "k"), frame([*known, None, "AB"], "c"), "k", "c").collect()}
    assert got == {"cu9900 ": (1, 0, "CU9900"), "CU990": (2, 1, "CU9900"), "CU99001": (1, 1, "CU9900"), "CU9800": (1, 1, "CU9900"),
                   "CU0014": (1, 1, None), "CU9090": (1, None, None), "Ab": (1, 0, None), "ü1": (1, 0, "Ü1"),
                   "ü": (1, 1, None), "far away": (1, None, None)}


def test_planted_amounts_stand_out(spark):
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_sales int, sls_quantity int"
    rows = [("S", "varied", 1, 1, 100 + i, 1) for i in range(-10, 11)] + [("wild", "varied", 1, 1, 1000, 2), ("two", "varied", 1, 1, 220, 2)]
    rows += [("S", "steady", 1, 1, 10 * q, q) for q in range(1, 9)] + [("zero", "steady", 1, 1, 5, 0), (None, None, 1, 1, 5, 1)]
    got = lines.unusual_amounts(spark.createDataFrame(rows, columns)).collect()
    assert [(r["sls_ord_num"], r["unit_amount"], r["usual_amount"]) for r in got] == [("wild", 500.0, 101.0)]


def test_chance_of_another_order_holds_later(spark):
    """Half of the customers order every other month, the others once; made up for the test."""
    rnd = random.Random(13)
    rows = []
    for c in range(1200):
        first = D(2021, 1, 1) + dt.timedelta(rnd.randint(0, 900))
        rows += [(c, first + dt.timedelta(60 * n)) for n in range(20 if c % 2 else 1)]
    days = repeat.order_days(spark.createDataFrame([*rows, *rows[:50], (None, D(2022, 1, 1)), (1, None)], "customer_key bigint, order_date date"))
    as_of = D(2023, 7, 1)
    before = {c for c, day in rows if day < as_of}
    got = {r["customer_key"]: r["chance"] for r in repeat.repeat_purchase_chance(days, as_of).collect()}
    later = {c for c, day in rows if as_of <= day < D(2024, 1, 1)} & before
    assert set(got) == before and all(0 <= p <= 1 for p in got.values())
    assert abs(sum(got.values()) / len(later) - 1) < 0.25
    best = sorted(got, key=got.get, reverse=True)[:len(got) // 10]
    assert len(later & set(best)) / len(best) > 1.5 * len(later) / len(got)
    measured = repeat.measured_chance(days, D(2024, 1, 1)).first()
    assert (measured["customers"], measured["ordered"]) == (len(got), pytest.approx(len(later) / len(got)))
    few = days.where("order_date = '2023-06-30'")
    assert {r["chance"] for r in repeat.repeat_purchase_chance(few, as_of).collect()} <= {0.5}
