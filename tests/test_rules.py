"""Hand-worked cases for the cleansing rules, segments and bands (small rows built here)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesyard.functions.expressions import (
    AGE_BAND_DEFAULT, AGE_BANDS, COST_BAND_DEFAULT, COST_BANDS, band, decode_codes, full_name, month_diff,
    normalize_gender, parse_int_date, prefer_source, product_segment, spend_segment, strip_key_prefix,
    strip_line_breaks, text_length, year_diff,
)
from salesyard.operators import cleanse
from salesyard.operators.windows import close_validity, latest_per_key


def test_amount_and_price_repair(spark):
    # (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((50, 2, 25), (50, 25)), ((None, 2, 25), (50, 25)), ((0, 2, 25), (50, 25)),
        ((40, 2, 25), (50, 25)), ((50, 2, -25), (50, 25)), ((7, 2, None), (7, 3)),
        ((-7, 2, None), (None, -3)), ((40, 2, -25), (50, 20)), ((None, 2, -25), (50, None)),
        ((50, 2, 0), (0, 25)), ((50, 0, None), (50, None)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "sls_sales int, sls_quantity int, sls_price int")
    out = df.select(cleanse.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("s"),
                    cleanse.repair_price("sls_sales", "sls_quantity", "sls_price").alias("p"),
                    "sls_sales", "sls_quantity", "sls_price").collect()
    got = {(r["sls_sales"], r["sls_quantity"], r["sls_price"]): (r["s"], r["p"]) for r in out}
    assert got == dict(cases)


def test_int_dates(spark):
    df = spark.createDataFrame([(20130105,), (0,), (-1,), (5489,), (None,), (20130231,), (201301050,)], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [dt.date(2013, 1, 5), None, None, None, None, None, None]


def test_code_decoding(spark):
    df = spark.createDataFrame([("m",), ("S ",), (" S",), ("X",), (None,)], "c string")
    got = [r[0] for r in df.select(decode_codes("c", cleanse.MARITAL_STATUS)).collect()]
    assert got == ["MARRIED", "SINGLE", "N/A", "N/A", "N/A"]
    lines = spark.createDataFrame([(" r ",), (None,)], "c string")
    assert [r[0] for r in lines.select(decode_codes("c", cleanse.PRODUCT_LINE, trim_left=True)).collect()] \
        == ["Road", "N/A"]


def test_key_prefix_and_separator_rules(spark):
    df = spark.createDataFrame([("NASab1",), ("nasab1",), ("ab1",), ("NAS ab1 ",)], "c string")
    assert [r[0] for r in df.select(strip_key_prefix("c")).collect()] == ["AB1", "AB1", "ab1", "AB1"]
    br = spark.createDataFrame([("Yes \r",), ("\r",), (None,), (" US\r\n",)], "c string")
    assert [r[0] for r in br.select(strip_line_breaks("c")).collect()] == ["Yes", "", None, "US"]


def test_gender_rules(spark):
    df = spark.createDataFrame([("F",), ("M",), ("Male",), (" ",), (None,), ("Female",), ("FEMALE",),
                                ("Unknown",)], "g string")
    fixed = [r[0] for r in df.select(normalize_gender("g")).collect()]
    assert fixed == ["Female", "Male", "Male", "N/A", "N/A", "Female", "Female", "N/A"]
    original = [r[0] for r in df.select(normalize_gender("g", as_written=True)).collect()]
    assert original == ["Female", "Male", "Male", "N/A", "N/A", "Male", "Male", "N/A"]
    pairs = spark.createDataFrame([("MALE", "Female"), ("N/A", "Female"), ("N/A", None)], "p string, f string")
    assert [r[0] for r in pairs.select(prefer_source("p", "f")).collect()] == ["MALE", "FEMALE", "N/A"]


def test_names_and_calendar_differences(spark):
    df = spark.createDataFrame([("Al", None)], "a string, b string")
    row = df.select(full_name("a", "b", strict=True), full_name("a", "b")).first()
    assert row[0] is None and row[1] == "Al "
    d = spark.createDataFrame([(dt.date(2020, 12, 31), dt.date(2021, 1, 1)),
                               (dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "a date, b date")
    assert [tuple(r) for r in d.select(year_diff("a", "b"), month_diff("a", "b")).collect()] == [(1, 1), (0, 11)]


def test_bands_and_segments(spark):
    costs = spark.createDataFrame([(99,), (100,), (500,), (501,), (1000,), (1001,), (None,), (-5,)], "c int")
    assert [r[0] for r in costs.select(band("c", COST_BANDS, COST_BAND_DEFAULT)).collect()] == [
        "Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000", "Below 100"]
    ages = spark.createDataFrame([(19,), (20,), (49,), (50,), (None,)], "a int")
    assert [r[0] for r in ages.select(band("a", AGE_BANDS, AGE_BAND_DEFAULT)).collect()] == [
        "Under 20", "20-29", "40-49", "50 and above", "50 and above"]
    seg = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9999), (None, 9999), (12, None)], "l int, s int")
    assert [r[0] for r in seg.select(spend_segment("l", "s")).collect()] == ["VIP", "Regular", "New", "New", "New"]
    perf = spark.createDataFrame([(50001,), (50000,), (10000,), (9999,), (None,)], "s long")
    assert [r[0] for r in perf.select(product_segment("s")).collect()] == [
        "High-Performer", "Mid-Range", "Mid-Range", "Low-Performer", "Low-Performer"]


def test_latest_version_per_key(spark):
    rows = [(1, "2020", dt.date(2020, 1, 1)), (1, "2021", dt.date(2021, 1, 1)), (1, "none", None),
            (2, "b", dt.date(2020, 5, 5)), (2, "a", dt.date(2020, 5, 5)), (3, "only-null", None)]
    df = spark.createDataFrame(rows, "k int, v string, d date")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["d"]).collect()}
    assert got == {1: "2021", 2: "a", 3: "only-null"}


def test_validity_closing(spark):
    df = spark.createDataFrame([("K", 1, dt.date(2019, 3, 1)), ("K", 2, dt.date(2020, 3, 1))],
                               "k string, i int, s date")
    got = [r["e"] for r in close_validity(df, ["k"], "s", ["i"], "e").orderBy("s").collect()]
    assert got == [dt.date(2020, 2, 29), None]


def test_product_key_split_and_fanout(spark):
    raw = spark.createDataFrame(
        [(1, "AB-CD-EF-12", "x", 10, "M", dt.datetime(2020, 1, 1), None),
         (2, "AB-CD", "y", None, None, dt.datetime(2020, 1, 1), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = {r["prd_id"]: (r["cat_id"], r["prd_key"], r["prd_cost"]) for r in cleanse.silver_products(raw).collect()}
    assert got == {1: ("AB_CD", "EF-12", 10), 2: ("AB_CD", "", 0)}


def test_silver_sales_keeps_every_line(spark):
    rows = [("SO1", "P", 1, 20200101, 20200102, 20200103, 10, 1, 10)] * 3
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                     "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                                     "sls_quantity int, sls_price int")
    assert cleanse.silver_sales(df).count() == 3
    assert cleanse.silver_sales(df).where(F.col("dwh_create_date").isNull()).count() == 0


def test_generic_row_checks(spark):
    from salesyard.operators import quality
    rows = [(1, " a", 5, dt.date(2020, 1, 1), dt.date(2019, 1, 1), 20200230),
            (2, "b", -1, dt.date(2020, 1, 1), dt.date(2021, 1, 1), 20200228),
            (2, None, None, None, dt.date(2030, 1, 1), None),
            (None, "c ", 0, dt.date(2020, 1, 1), None, 0)]
    df = spark.createDataFrame(rows, "id int, name string, cost int, start date, stop date, d int")
    ids = lambda frame: sorted((r["id"] for r in frame.collect()), key=lambda v: (v is not None, v))
    assert {(r["id"], r["row_count"]) for r in quality.check_primary_key(df, "id").collect()} == {(2, 2), (None, 1)}
    assert ids(quality.check_whitespace(df, ["name"])) == [None, 1]
    assert ids(quality.check_not_null(df, ["name", "stop"])) == [None, 2]
    assert ids(quality.check_range(df, ["cost"], 0)) == [2, 2]
    assert ids(quality.check_range(df, ["cost"], 0, allow_null=True)) == [2]
    assert ids(quality.check_range(df, ["cost"], 0, inclusive=False, allow_null=True)) == [None, 2]
    assert ids(quality.check_date_order(df, "start", "stop")) == [1]
    assert ids(quality.check_int_date(df, "d")) == [None, 1]
    assert ids(quality.check_future_dates(df, "stop", dt.date(2024, 1, 1))) == [2]
    parent = spark.createDataFrame([(1,), (None,)], "pid int")
    assert ids(quality.check_foreign_key(df, parent, "id", "pid")) == [2, 2]
    assert {(r["cost"], r["occurrences"]) for r in quality.value_domain(df, "cost").collect()} \
        == {(5, 1), (-1, 1), (None, 1), (0, 1)}


def test_source_agreement_prefers_primary(spark):
    from salesyard.operators import quality
    df = spark.createDataFrame([("MALE", "Female"), ("N/A", "Female"), ("N/A", None), ("N/A", None)],
                               "crm string, erp string")
    got = {(r["crm"], r["erp"], r["chosen"], r["rows"]) for r in quality.source_agreement(df, "crm", "erp").collect()}
    assert got == {("MALE", "Female", "MALE", 1), ("N/A", "Female", "FEMALE", 1), ("N/A", None, "N/A", 2)}


def test_generic_cleansing_steps(spark):
    from salesyard.functions.expressions import fill_default, null_future_dates
    df = spark.createDataFrame([(1, " x ", None, dt.date(2030, 1, 1), None), (None, "y", -3, dt.date(2000, 1, 1),
                                                                         dt.date(2001, 1, 1))],
                               "id int, name string, cost int, born date, ended date")
    assert [r["name"] for r in cleanse.trim_columns(df, ["name"]).collect()] == ["x", "y"]
    assert [r["id"] for r in cleanse.drop_null_rows(df, ["id"]).collect()] == [1]
    assert [r["id"] for r in cleanse.current_versions(df, "ended").collect()] == [1]
    assert cleanse.rename_columns(df, {"cost": "price", "id": "key"}).columns == ["price", "key"]
    out = df.select(fill_default("cost", 0).alias("c"), null_future_dates("born", dt.date(2024, 1, 1)).alias("b"))
    assert [tuple(r) for r in out.collect()] == [(0, None), (-3, dt.date(2000, 1, 1))]
    assert "dwh_create_date" in cleanse.stamp_load_time(df).columns


def test_extract_csv_reader_keeps_text_as_written(spark, scratch):
    import os
    from salesyard.sources.bronze import BRONZE_SCHEMAS, read_extract
    path = os.path.join(scratch, "cust_info.csv")
    # Made-up customer rows: a quote inside a name, padded names, empty fields and a bad id.
    with open(path, "w", encoding="utf-8") as f:
        f.write("cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n")
        f.write('11000,CU000000011000, Jon ,"Yang,M,M,2025-10-06\n')
        f.write("11001,CU000000011001,,Huang,S,,2025-10-06\n")
        f.write("x,CU000000011002,Ruben,Torres,M,M,2025-10-06\n")
    rows = read_extract(spark, path, BRONZE_SCHEMAS["crm_cust_info"]).collect()
    assert len(rows) == 3
    assert (rows[0]["cst_firstname"], rows[0]["cst_lastname"]) == (" Jon ", '"Yang')
    assert rows[0]["cst_create_date"] == dt.date(2025, 10, 6)
    assert rows[1]["cst_firstname"] is None and rows[1]["cst_gndr"] is None
    assert rows[2]["cst_id"] is None and rows[2]["cst_firstname"] == "Ruben"


def _fact(spark, rows):
    return spark.createDataFrame(rows, "order_number string, product_key long, customer_key long, "
                                       "order_date date, sales_amount int, quantity int, price int")


def test_monthly_mean_price_and_its_cumulative_mean(spark):
    from salesyard.operators import analytics
    fact = _fact(spark, [("o1", 1, 1, dt.date(2020, 1, 3), 1, 1, 1), ("o2", 1, 1, dt.date(2020, 1, 9), 2, 1, 2),
                         ("o3", 1, 1, dt.date(2020, 2, 1), 4, 1, 4), ("o4", 1, 1, None, 100, 1, 100)])
    got = [(r["month"], r["avg_price"], r["moving_average"]) for r in analytics.monthly_running_price(fact).collect()]
    assert got == [(dt.date(2020, 1, 1), 1, 1), (dt.date(2020, 2, 1), 4, 2)]


def test_yearly_performance_against_mean_and_previous_year(spark):
    from salesyard.operators import analytics
    from salesyard.operators.keys import Keyed
    fact = _fact(spark, [("o1", 1, 1, dt.date(2011, 5, 1), 10, 1, 10), ("o2", 1, 1, dt.date(2013, 5, 1), 15, 1, 15)])
    products = Keyed(spark.createDataFrame([(1, "Bike")], "product_key long, product_name string"), 1)
    got = [(r["order_year"], r["current_sales"], r["avg_sales_year"], r["difference_avg"], r["prev_year_sales"],
            r["prev_year_diff"]) for r in analytics.product_yearly_performance(fact, products).collect()]
    assert got == [(2011, 10, 12, -2, None, None), (2013, 15, 12, 3, 10, 5)]


def test_future_dates_end_after_the_as_of_day(spark):
    from salesyard.functions.expressions import null_future_dates
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),)], "d date")
    assert [r[0] for r in df.select(null_future_dates("d", dt.date(2024, 1, 1))).collect()] == [dt.date(2024, 1, 1), None]


def test_text_length_ignores_trailing_spaces(spark):
    texts = spark.createDataFrame([(" ab  ",), ("",), ("   ",), ("é😀",), (None,)], "t string")
    assert [r[0] for r in texts.select(text_length("t")).collect()] == [3, 0, 0, 2, None]
    assert spark.range(1).select(text_length(F.lit(20230101))).first()[0] == 8
