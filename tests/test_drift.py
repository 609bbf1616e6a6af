"""Column drift against the exact distance of both distributions, on values made up for the tests."""

from __future__ import annotations

import random

import pytest

from salesyard.operators import drift

COLUMNS = "id bigint, name string, day date, steady int"


def distance(a, b):
    if not a or not b:
        return None
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    return max(abs(share(a, v) - share(b, v)) for v in {*a, *b})


@pytest.mark.parametrize("values_per_range", [drift.VALUES_PER_RANGE, 300])
def test_shift_is_the_largest_difference_of_shares(spark, monkeypatch, values_per_range):
    monkeypatch.setattr(drift, "VALUES_PER_RANGE", values_per_range)
    rnd = random.Random(10)
    some = lambda v: None if rnd.random() < 0.1 else v
    row = lambda low, letters: (some(rnd.randint(low, 3000)), some("".join(rnd.choices(letters, k=3))), None, some(rnd.choice([1, 1, 1, 7])))
    loads = [[row(0, "abcé") for _ in range(1500)], [row(900, "bcdé😀") for _ in range(900)]]
    summaries = [drift.summarize_columns({"t": spark.createDataFrame(rows, COLUMNS)}) for rows in loads]
    assert summaries[0].count() < 3 * (drift.GRID + 1) + 1
    got = {r["column_name"]: r for r in drift.column_drift(*summaries).collect()}
    for i, name in enumerate(["id", "name", "day", "steady"]):
        before, after = ([r[i] for r in rows] for rows in loads)
        r = got[name]
        assert (r["rows_before"], r["rows_after"]) == (1500, 900)
        assert (r["nulls_before"], r["nulls_after"]) == (before.count(None), after.count(None))
        exact = distance([v for v in before if v is not None], [v for v in after if v is not None])
        assert r["shift"] == (None if exact is None else pytest.approx(exact, abs=0.01))
    assert got["id"]["shift"] > 0.25 > 0.05 > got["steady"]["shift"]


def test_tables_without_rows_have_no_shift(spark):
    rows, none = spark.createDataFrame([(1, "a", None, 1)], COLUMNS), spark.createDataFrame([], COLUMNS)
    got = drift.column_drift(drift.summarize_columns({"t": none}), drift.summarize_columns({"t": rows})).collect()
    assert {(r["column_name"], r["rows_before"], r["rows_after"], r["shift"]) for r in got} == {(c, 0, 1, None) for c in ("id", "name", "day", "steady")}
    same = drift.column_drift(*[drift.summarize_columns({"t": rows})] * 2).collect()
    assert {r["column_name"]: r["shift"] for r in same} == {"id": 0, "name": 0, "day": None, "steady": 0}
