"""Customer and product reports: one row of measures and segments per key.

Both reports aggregate the dated fact per surrogate key first (distinct
counts included) and only then attach dimension attributes.  A surrogate key
names at most one dimension row, so this equals joining first and grouping by
the dimension columns, with one join per key instead of per order line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import (
    AGE_BAND_DEFAULT, AGE_BANDS, avg_ratio, band, full_name, int_div, lit_date, month_diff,
    product_segment, spend_segment, year_diff,
)
from salesyard.operators.cleanse import drop_null_rows
from salesyard.operators.gold import star_join
from salesyard.operators.joins import dealt
from salesyard.operators.keys import Keyed

DEFAULT_AS_OF = _dt.date(2024, 1, 1)

CUSTOMER_REPORT_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "last_order_date", "recency", "total_orders", "total_sales", "total_quantity", "total_products",
    "lifespan", "avg_order_value", "avg_monthly_spend"]

PRODUCT_REPORT_COLUMNS = [
    "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
    "recency_in_months", "product_segment", "lifespan", "total_orders", "total_sales",
    "total_quantity", "total_customers", "avg_selling_price", "avg_order_revenue",
    "avg_monthly_revenue"]


def _per_key(fact: DataFrame, lines: int | None, key: str, counted: str, name: str, *measures: Column) -> DataFrame:
    """Dated sales per ``key``: the measures, distinct orders as total_orders, and distinct ``counted`` as ``name``.

    Two distinct counts in one aggregate would copy every line for each of them;
    one at a time needs no copies.  Each is dealt by what it counts, so that no task
    holds more than its share of the ``lines``.
    """
    dated = drop_null_rows(fact, ["order_date"])
    lines = dated.count() if lines is None else lines
    orders = dealt(dated, key, "order_number", rows=lines).groupBy(key).agg(
        F.count_distinct("order_number").alias("total_orders"), *measures)
    others = dealt(dated, key, counted, rows=lines).groupBy(key).agg(
        F.count_distinct(counted).alias(name)).withColumnRenamed(key, "_key")
    return orders.join(others, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def customer_report(fact: DataFrame, customers: Keyed, as_of=DEFAULT_AS_OF,
                    as_written: bool = False, lines: int | None = None) -> DataFrame:
    """One row per customer key with a dated sale; unmatched facts form a NULL row.

    ``lines`` is the number of order lines, if it is known.

    ``as_written`` reproduces the original column list, in which a missing
    comma emits the product count under the name ``lifespan`` and drops the
    real lifespan (segment and monthly spend still use the real one).
    """
    today = lit_date(as_of)
    per_key = _per_key(
        fact, lines, "customer_key", "product_key", "total_products",
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"))
    joined = star_join(per_key, customers, "customer_key",
                       ["customer_number", "first_name", "last_name", "birthdate"])
    base = joined.select(
        "customer_key", "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        year_diff("birthdate", today).cast("int").alias("age"),
        "last_order_date", "total_orders", "total_sales", "total_quantity", "total_products",
        month_diff("first_order_date", "last_order_date").cast("int").alias("lifespan"))
    out = base.select(
        "customer_key", "customer_number", "customer_name", "age",
        band("age", AGE_BANDS, AGE_BAND_DEFAULT).alias("age_group"),
        spend_segment("lifespan", "total_sales").alias("customer_segment"),
        "last_order_date",
        month_diff("last_order_date", today).cast("int").alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products", "lifespan",
        F.when(F.col("total_sales") == 0, F.lit(0).cast("long"))
         .otherwise(int_div("total_sales", "total_orders")).alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, F.col("total_sales"))
         .otherwise(int_div("total_sales", "lifespan")).alias("avg_monthly_spend"))
    if as_written:
        cols = [c for c in CUSTOMER_REPORT_COLUMNS if c not in ("total_products", "lifespan")]
        at = cols.index("total_quantity") + 1
        return out.select(*cols[:at], F.col("total_products").alias("lifespan"), *cols[at:])
    return out.select(*CUSTOMER_REPORT_COLUMNS)


def product_report(fact: DataFrame, products: Keyed, as_of=DEFAULT_AS_OF, lines: int | None = None) -> DataFrame:
    """One row per product key with a dated sale; unmatched facts form a NULL row.

    ``lines`` is the number of order lines, if it is known.
    """
    today = lit_date(as_of)
    per_key = _per_key(
        fact, lines, "product_key", "customer_key", "total_customers",
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.max("order_date").alias("last_sale_date"),
        F.min("order_date").alias("first_sale_date"),
        avg_ratio("sales_amount", "quantity", 1).alias("avg_selling_price"))
    joined = star_join(per_key, products, "product_key", ["product_name", "category", "subcategory", "cost"])
    base = joined.withColumn("lifespan", month_diff("first_sale_date", "last_sale_date").cast("int"))
    return base.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        month_diff("last_sale_date", today).cast("int").alias("recency_in_months"),
        product_segment("total_sales").alias("product_segment"),
        "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        "avg_selling_price",
        F.when(F.col("total_orders") == 0, F.lit(0).cast("long"))
         .otherwise(int_div("total_sales", "total_orders")).alias("avg_order_revenue"),
        F.when(F.col("lifespan") == 0, F.col("total_sales"))
         .otherwise(int_div("total_sales", "lifespan")).alias("avg_monthly_revenue"))
