"""The large-data code paths give the same answers as their simple forms.

Dense keys split into many ranges, the salted skew join, and the map-side
latest-version aggregate are forced on small inputs and compared with a plain
global ``row_number``, a plain join and a window respectively.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesyard.operators import analytics, repeat, reports
from salesyard.operators.joins import hot_keys, lookup_left, salt_count
from salesyard.operators.keys import Keyed, add_surrogate_key
from salesyard.operators.windows import latest_per_key


def _people(spark, n=3000):
    rows = []
    for i in range(n):
        name = None if i % 17 == 0 else f"n{i % 97:03d}"
        day = None if i % 23 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=i % 40)
        rows.append((i % 700 if i % 31 else None, name, day, i))
    return spark.createDataFrame(rows, "a int, b string, c date, id int")


def test_dense_keys_across_many_ranges_equal_global_numbering(spark):
    df = _people(spark)
    order = ["a", "b", "c", "id"]
    keyed = add_surrogate_key(df, order, "k", rows_per_range=97)
    assert keyed.rows == 3000
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    expected = {r["id"]: r["k"] for r in df.withColumn("k", F.row_number().over(w)).collect()}
    got = {r["id"]: r["k"] for r in keyed.df.collect()}
    assert got == expected
    assert sorted(got.values()) == list(range(1, 3001))


def test_dense_keys_with_capped_range_count_equal_global_numbering(spark):
    df = _people(spark, 1200)
    order = ["a", "b", "c", "id"]
    keyed = add_surrogate_key(df, order, "k", rows_per_range=10)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    expected = {r["id"]: r["k"] for r in df.withColumn("k", F.row_number().over(w)).collect()}
    assert {r["id"]: r["k"] for r in keyed.df.collect()} == expected


def test_salted_join_spreads_null_keys_and_keeps_them_unmatched(spark):
    # A third of the fact rows have no key at all, another third share key 3.
    fact = spark.createDataFrame([(None if i % 3 == 0 else (3 if i % 3 == 1 else i % 40), i) for i in range(900)],
                                 "k int, v int")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(40)], "k int, name string")
    salted = lookup_left(fact, dim, "k", "k", dim_rows=None, salts=8, skew="salt")
    got = {r["v"]: r["name"] for r in salted.collect()}
    assert len(got) == 900
    assert all(got[v] is None for v in range(0, 900, 3))
    assert all(got[v] == "d3" for v in range(1, 900, 3))


def test_salt_count_follows_the_hottest_key():
    assert salt_count({"a": 10_000_000, "b": 3}, 1_000_000) == 10
    assert salt_count({"a": 5}, 1_000_000) == 2
    assert salt_count({"a": 10**12}, 1_000_000) == 1_000_000
    assert salt_count({}, 1_000_000) == 2


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = _people(spark, 1000)
    a = {r["id"]: r["k"] for r in add_surrogate_key(df.repartition(7), ["c", "b", "id"], "k", 50).df.collect()}
    b = {r["id"]: r["k"] for r in add_surrogate_key(df.coalesce(1), ["c", "b", "id"], "k", 50).df.collect()}
    assert a == b


def test_dense_keys_compute_their_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    df = _people(spark, 1000).mapInPandas(counted, "a int, b string, c date, id int")
    assert add_surrogate_key(df, ["id"], "k", rows_per_range=100).df.count() == 1000
    assert computed.value == 1000


def test_salted_join_equals_plain_join(spark):
    # One key holds a third of the fact rows; the dimension repeats one key.
    fact = spark.createDataFrame([(7 if i % 3 == 0 else i % 50, i) for i in range(3000)] + [(None, -1)],
                                 "k int, v int")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(40)] + [(7, "again")], "k int, name string")
    assert 7 in hot_keys(fact, "k", share=0.1)
    salted = lookup_left(fact, dim, "k", "k", dim_rows=None, rows_per_task=100, skew="salt")
    plain = fact.join(dim.withColumnRenamed("k", "dk"), F.col("k") == F.col("dk"), "left").drop("dk")
    norm = lambda d: sorted((tuple(r) for r in d.select("k", "v", "name").collect()), key=str)
    assert norm(salted) == norm(plain)
    assert norm(lookup_left(fact, dim, "k", "k", dim_rows=None, salts=32, skew="salt")) == norm(plain)
    assert norm(lookup_left(fact, dim, "k", "k", dim_rows=None)) == norm(plain)
    broadcast = lookup_left(fact, dim, "k", "k", dim_rows=41)
    assert norm(broadcast) == norm(plain)


def test_latest_per_key_equals_window_form(spark):
    df = _people(spark).where(F.col("a").isNotNull())
    got = sorted(tuple(r) for r in latest_per_key(df, ["a"], ["c"], ["b", "id"]).collect())
    w = Window.partitionBy("a").orderBy(F.col("c").desc_nulls_last(), F.col("b").asc_nulls_first(), "id")
    ref = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert got == sorted(tuple(r) for r in ref.collect())


def test_folded_key_matching(spark):
    from salesyard.operators.joins import anti_join, enrich
    facts = spark.createDataFrame([("ab ", 1), ("AB", 2), ("x", 3), (None, 4), (" ab", 5)], "k string, v int")
    dim = spark.createDataFrame([("ab", "found")], "k string, label string")
    labels = lambda d: {r["v"]: r["label"] for r in d.collect()}
    assert labels(lookup_left(facts, dim, "k", "k", dim_rows=1)) == {1: None, 2: None, 3: None, 4: None, 5: None}
    folded = {1: "found", 2: "found", 3: None, 4: None, 5: None}
    assert labels(lookup_left(facts, dim, "k", "k", dim_rows=1, fold_case=True)) == folded
    assert labels(lookup_left(facts, dim, "k", "k", dim_rows=None, salts=4, fold_case=True, skew="salt")) == folded
    assert labels(enrich(facts, dim, "k", "k", fold_case=True)) == folded
    assert sorted(r["v"] for r in anti_join(facts, dim, "k", "k", fold_case=True).collect()) == [3, 5]
    assert sorted(r["v"] for r in anti_join(facts, dim, "k", "k").collect()) == [1, 2, 3, 5]


def test_shuffled_lookup_lets_adaptive_execution_split_a_hot_key(spark, capsys):
    # A third of the fact rows carry key 7; tiny thresholds make its partition count as skewed.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = spark.range(60000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("v"))
        dim = spark.range(500).select(F.col("id").alias("k"), F.concat(F.lit("d"), F.col("id")).alias("name"))
        out = lookup_left(fact, dim, "k", "k", dim_rows=None)
        rows = out.collect()
        assert len(rows) == 60000 and all(r["name"] == f"d{r['k']}" for r in rows)
        capsys.readouterr()
        out.explain()
        assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_shuffled_lookup_of_a_known_dimension_does_not_sort_the_fact(spark, capsys):
    fact = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (9, 13), (None, 14)], "k long, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, name string")
    got = lookup_left(fact, dim, "k", "k", dim_rows=4, broadcast_limit=0)
    assert sorted((r["v"], r["name"]) for r in got.collect()) == [
        (10, "a"), (11, "a"), (12, "b"), (12, "c"), (13, None), (14, None)]
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    # A dimension too large for the memory of its tasks is sorted, since a sort can spill.
    lookup_left(fact, dim, "k", "k", dim_rows=10**12).explain()
    assert "ShuffledHashJoin" not in capsys.readouterr().out


def test_star_join_of_a_top_n_cuts_a_large_dimension_first(spark):
    from salesyard.operators.gold import star_join
    from salesyard.operators.keys import Keyed
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(1, 200)], "k long, name string")
    top = spark.createDataFrame([(5, 1), (None, 2), (500, 3)], "k long, total int")
    # The dimension's row count is overstated so that it counts as too large to broadcast.
    large = Keyed(dim, 10**9)
    got = {r["total"]: r["name"] for r in star_join(top, large, "k", ["name"], left_rows=3).collect()}
    assert got == {1: "n5", 2: None, 3: None}
    assert {r["total"]: r["name"] for r in star_join(top, large, "k", ["name"]).collect()} == got


def test_broadcast_needs_both_a_row_and_a_byte_bound(spark):
    from salesyard.operators.joins import BROADCAST_BYTE_LIMIT, estimated_bytes
    narrow = spark.createDataFrame([], "k long, v long")
    wide = spark.createDataFrame([], ", ".join(f"c{i} string" for i in range(40)))
    assert estimated_bytes(narrow, 2_000_000) <= BROADCAST_BYTE_LIMIT
    assert estimated_bytes(wide, 2_000_000) > BROADCAST_BYTE_LIMIT


def _lines(spark):
    return spark.createDataFrame([
        ("A", 1, 1, dt.date(2022, 1, 5), 10, 1, 10), ("A", 2, 1, dt.date(2022, 1, 4), 5, 2, 3), ("B", 1, 1, dt.date(2022, 1, 5), None, 1, 9),
        ("C", 2, 2, dt.date(2022, 3, 1), 20, 1, 20), (None, 1, 2, dt.date(2022, 2, 1), 4, 1, 4), ("D", None, None, None, 1, 1, None)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int, price int")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_reports_count_distinct_values_in_as_many_tasks_as_the_lines_need(spark, capsys):
    people = Keyed(spark.createDataFrame([(1, "n1", "a", "b", None), (2, "n2", "c", "d", None)],
                                         "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date"), 2)
    goods = Keyed(spark.createDataFrame([(1, "p", "c", "s", 1), (2, "q", "c", "s", 1)],
                                        "product_key bigint, product_name string, category string, subcategory string, cost int"), 2)
    for report, dim, others, counts in ((reports.customer_report, people, "total_products", [(1, 2), (2, 2)]),
                                        (reports.product_report, goods, "total_customers", [(2, 2), (2, 2)])):
        got = report(_lines(spark), dim, lines=10_000_000)
        assert _plan(got, capsys).count(", 20), REPARTITION_BY_NUM") == 2
        assert sorted(tuple(r) for r in got.select("total_orders", others).collect()) == counts
        assert sorted(map(str, got.collect())) == sorted(map(str, report(_lines(spark), dim).collect()))


def test_measures_count_orders_in_as_many_tasks_as_the_lines_need(spark, capsys):
    got = analytics.sales_measures(_lines(spark), 10_000_000)
    assert ", 20), REPARTITION_BY_NUM" in _plan(got, capsys)
    assert tuple(got.first()) == (40, 7, 9, 5, 4, 2)
    people = Keyed(spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "customer_key bigint, first_name string, last_name string"), 2)
    least = analytics.least_active_customers(_lines(spark), people, lines=10_000_000)
    assert ", 20), REPARTITION_BY_NUM" in _plan(least, capsys)
    assert [tuple(r) for r in least.collect()] == [(None, None, None, 1), (2, "c", "d", 1), (1, "a", "b", 2)]
    goods = spark.createDataFrame([(1,), (2,)], "product_key bigint")
    key = analytics.key_measures(_lines(spark), people.df, goods, 10_000_000)
    assert ", 20), REPARTITION_BY_NUM" in _plan(key, capsys)
    assert [r["measure_value"] for r in key.collect()] == [40, 7, 9, 4, 2, 2, 2]


def test_traits_and_outcome_of_customers_take_one_shuffle(spark, capsys):
    days = spark.createDataFrame([(1, dt.date(2022, 1, 5)), (1, dt.date(2022, 8, 1)), (2, dt.date(2022, 1, 5)),
                                  (2, dt.date(2023, 8, 1)), (3, dt.date(2022, 8, 1))], "customer_key bigint, order_date date")
    got = repeat.customers_as_of(days, dt.date(2022, 7, 1), 6)
    assert _plan(got, capsys).count("Exchange hashpartitioning") == 1
    assert {r["customer_key"]: r["again"] for r in got.collect()} == {1: 1.0, 2: 0.0}
