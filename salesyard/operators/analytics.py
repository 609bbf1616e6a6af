"""Exploration and business-analysis queries over the gold star.

Queries that group facts by a dimension attribute first aggregate the fact by
its surrogate key (a map-side combined aggregate), and only then join the
dimension: the join sees one row per key instead of one per order line, and a
customer or product that holds a large share of the lines costs nothing extra.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import (
    COST_BAND_DEFAULT, COST_BANDS, band, full_name, int_avg, lit_date, month_diff, spend_segment, year_diff,
)
from salesyard.operators.cleanse import drop_null_rows
from salesyard.operators.gold import star_join
from salesyard.operators.joins import dealt
from salesyard.operators.keys import Keyed
from salesyard.operators.windows import (
    compare_to_average, compare_to_previous, rank_top_n, running_average, running_total, share_of_total, top_n,
)

DEFAULT_AS_OF = _dt.date(2024, 1, 1)


def _dated(fact: DataFrame) -> DataFrame:
    return drop_null_rows(fact, ["order_date"])


def combine_single_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Puts the columns of several one-row frames side by side in one row.

    Done as a union and a final aggregate, so no join is planned.
    """
    cols = [c for f in frames for c in f.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.max(c).alias(c) for c in cols])


def _by_key_then_dim(fact: DataFrame, dim: Keyed, key: str, measures: Sequence[Column],
                     attrs: Sequence[str]) -> DataFrame:
    """Aggregates the fact per surrogate key, then attaches dimension attributes."""
    return star_join(fact.groupBy(key).agg(*measures), dim, key, attrs)


# ----------------------------------------------------------------- exploration


def countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries, exactly as cleansed (NULL and '' included)."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame, depth: int = 3) -> DataFrame:
    """Distinct category; with subcategory; with product name (``depth`` 1-3)."""
    cols = ["category", "subcategory", "product_name"][:depth]
    return products.select(*cols).distinct()


def category_lists(products: DataFrame) -> DataFrame:
    """The distinct categories, then the distinct category-subcategory pairs, told apart by ``level``."""
    one = product_hierarchy(products, 1).select(F.lit("category").alias("level"), "category",
                                                F.lit(None).cast("string").alias("subcategory"))
    return one.unionByName(product_hierarchy(products, 2).select(F.lit("subcategory").alias("level"), "category", "subcategory"))


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order dates and the calendar years and months between them."""
    agg = fact.agg(F.min("order_date").alias("earliest_date"), F.max("order_date").alias("latest_date"))
    return agg.select("earliest_date", "latest_date",
                      year_diff("earliest_date", "latest_date").alias("order_range_years"),
                      month_diff("earliest_date", "latest_date").alias("order_range_months"))


def customer_age_range(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ages of the oldest and youngest customers in calendar years as of ``as_of``."""
    agg = customers.agg(F.min("birthdate").alias("lo"), F.max("birthdate").alias("hi"))
    return agg.select(year_diff("lo", lit_date(as_of)).alias("oldest_cust"),
                      year_diff("hi", lit_date(as_of)).alias("youngest_cust"))


def sales_measure_columns() -> list[Column]:
    """Aggregates shared by the exact and approximate headline measures."""
    return [F.sum("sales_amount").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("items_sold"),
            int_avg("price").alias("avg_price"),
            F.count("order_number").alias("order_lines")]


def _distinct_orders(fact: DataFrame, lines: int | None, name: str) -> DataFrame:
    """The number of distinct orders as one row; each task looks at its share of the ``lines``."""
    numbers = drop_null_rows(fact.select("order_number"), ["order_number"])
    return dealt(numbers, "order_number", rows=lines).agg(F.count_distinct("order_number").alias(name))


def sales_measures(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Revenue, items, truncated mean price, lines, distinct orders and distinct buyers.

    ``lines`` is the number of order lines, if it is known.
    """
    measures = fact.agg(*sales_measure_columns(), F.count_distinct("customer_key").alias("customers_placed_orders"))
    row = combine_single_rows([measures, _distinct_orders(fact, lines, "total_orders")])
    return row.select("total_sales", "items_sold", "avg_price", "order_lines", "total_orders", "customers_placed_orders")


# Relative standard deviation of the HyperLogLog++ distinct counts: 8,192
# registers per sketch, a standard error near 1.2%, so an estimate within 5% of
# the exact count is a better than four-sigma event.
APPROX_RSD = 0.015


def approx_sales_measures(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`sales_measures` with HyperLogLog++ distinct counts (relative error ``rsd``).

    Each distinct count is a fixed-size sketch merged map-side, so the cost no
    longer grows with the number of distinct orders.
    """
    return fact.agg(*sales_measure_columns(),
                    F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders"),
                    F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def dimension_counts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Product rows, distinct product keys and customers in the dimensions."""
    p = products.agg(F.count(F.lit(1)).alias("product_rows"),
                     F.count_distinct("product_key").alias("distinct_products"))
    c = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    return combine_single_rows([p, c])


# Names of the key business measures, in report order.
KEY_MEASURES = ["Total Sales", "Items Sold", "Avg Sell Price", "Total Orders", "Total Products",
                "Total Customers", "Customers Placed Orders"]


def key_measures(fact: DataFrame, customers: DataFrame, products: DataFrame, lines: int | None = None) -> DataFrame:
    """The seven key measures as a name-value list; ``lines`` is the number of order lines, if it is known."""
    f = fact.agg(F.sum("sales_amount").cast("long").alias("Total Sales"),
                 F.sum("quantity").cast("long").alias("Items Sold"),
                 int_avg("price").alias("Avg Sell Price"),
                 F.count_distinct("customer_key").alias("Customers Placed Orders"))
    p = products.agg(F.count_distinct("product_key").alias("Total Products"))
    c = customers.agg(F.count("customer_key").alias("Total Customers"))
    row = combine_single_rows([f, _distinct_orders(fact, lines, "Total Orders"), p, c])
    stacked = row.unpivot([], [F.col(f"`{m}`").cast("long").alias(m) for m in KEY_MEASURES],
                          "measures", "measure_value")
    return stacked


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc_nulls_first(key))


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country, largest first."""
    return _count_by(customers, "country", "total_cust")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Customers per reconciled gender, largest first."""
    return _count_by(customers, "gender", "total_cust")


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category, largest first."""
    return _count_by(products, "category", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Truncated mean cost per category; defaulted zero and negative costs count."""
    return (products.groupBy("category").agg(int_avg("cost").alias("avg_cost"))
            .orderBy(F.desc_nulls_last("avg_cost"), F.asc_nulls_first("category")))


def revenue_by_category(fact: DataFrame, products: Keyed) -> DataFrame:
    """Revenue per product category; facts without a product join the NULL category."""
    per_key = _by_key_then_dim(fact, products, "product_key",
                               [F.sum("sales_amount").alias("s")], ["category"])
    return (per_key.groupBy("category").agg(F.sum("s").cast("long").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category")))


def revenue_by_customer(fact: DataFrame, customers: Keyed) -> DataFrame:
    """Revenue per customer id and full name (NULL when either name is NULL)."""
    per_key = _by_key_then_dim(fact, customers, "customer_key",
                               [F.sum("sales_amount").alias("s")], ["customer_id", "first_name", "last_name"])
    named = per_key.select("customer_id", full_name("first_name", "last_name", strict=True).alias("cust_name"), "s")
    return (named.groupBy("customer_id", "cust_name").agg(F.sum("s").cast("long").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_id")))


def items_by_country(fact: DataFrame, customers: Keyed) -> DataFrame:
    """Items sold per customer country; spellings are not merged."""
    per_key = _by_key_then_dim(fact, customers, "customer_key", [F.sum("quantity").alias("q")], ["country"])
    return (per_key.groupBy("country").agg(F.sum("q").cast("long").alias("sold_items"))
            .orderBy(F.desc_nulls_last("sold_items"), F.asc_nulls_first("country")))


def revenue_by_product_name(fact: DataFrame, products: Keyed) -> DataFrame:
    """Revenue per product name: versions and products sharing a name merge."""
    per_key = _by_key_then_dim(fact, products, "product_key",
                               [F.sum("sales_amount").alias("s")], ["product_name"])
    return per_key.groupBy("product_name").agg(F.sum("s").cast("long").alias("total_revenue"))


def _top_order() -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_name")]


def top_products(fact: DataFrame, products: Keyed, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue; ties by name, NULL first."""
    return top_n(revenue_by_product_name(fact, products), _top_order(), n)


def bottom_products(fact: DataFrame, products: Keyed, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue; NULL revenue first, ties by name, NULL first."""
    order = [F.asc_nulls_first("total_revenue"), F.asc_nulls_first("product_name")]
    return top_n(revenue_by_product_name(fact, products), order, n)


def ranked_products(fact: DataFrame, products: Keyed, n: int = 5) -> DataFrame:
    """:func:`top_products` with a gapless rank column."""
    return rank_top_n(revenue_by_product_name(fact, products), _top_order(), n, "rank_products")


def least_active_customers(fact: DataFrame, customers: Keyed, n: int = 3, lines: int | None = None) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders among those with facts.

    Facts without a customer form one group that competes like any other;
    ties go to the smaller key, NULL first.  ``lines`` is the number of order
    lines, if it is known.
    """
    per_key = dealt(fact, "customer_key", "order_number", rows=lines).groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    best = top_n(per_key, [F.asc("total_orders"), F.asc_nulls_first("customer_key")], n)
    named = star_join(best, customers, "customer_key", ["first_name", "last_name"], left_rows=n)
    return named.select("customer_key", "first_name", "last_name", "total_orders") \
        .orderBy(F.asc("total_orders"), F.asc_nulls_first("customer_key"))


# ------------------------------------------------------------ business analysis


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Yearly revenue, distinct buying customers and quantity (dated facts)."""
    return (_dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_year"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue, distinct buying customers and quantity (dated facts), by first day of month."""
    return (_dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_month"))


def approx_sales_by_year(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`sales_by_year` with a HyperLogLog++ estimate of buying customers."""
    return (_dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))
            .orderBy("order_year"))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Dated revenue per month (first day of the month)."""
    return (_dated(fact).groupBy(F.trunc("order_date", "month").alias("date"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales")))


def monthly_running_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that never resets."""
    return running_total(monthly_sales(fact), "total_sales", "date", "running_total") \
        .select("date", "total_sales", F.col("running_total").cast("long").alias("running_total")) \
        .orderBy("date")


def monthly_running_price(fact: DataFrame) -> DataFrame:
    """Monthly truncated mean price and the cumulative truncated mean of those means."""
    monthly = (_dated(fact).groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(int_avg("price").alias("avg_price")))
    return running_average(monthly, "avg_price", "month", "moving_average") \
        .select("month", "avg_price", "moving_average").orderBy("month")


def product_yearly_performance(fact: DataFrame, products: Keyed) -> DataFrame:
    """Each product name's yearly sales against its own mean year and previous year with sales."""
    dated = _dated(fact).withColumn("order_year", F.year("order_date"))
    per_key = dated.groupBy("order_year", "product_key").agg(F.sum("sales_amount").alias("s"))
    named = star_join(per_key, products, "product_key", ["product_name"])
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("s").cast("long").alias("current_sales"))
    with_avg = compare_to_average(yearly, ["product_name"], "current_sales", "avg_sales_year", "difference_avg")
    with_prev = compare_to_previous(with_avg, ["product_name"], "order_year", "current_sales",
                                    "prev_year_sales", "prev_year_diff")
    return with_prev.select("order_year", "product_name", "current_sales", "avg_sales_year",
                            "difference_avg", "prev_year_sales", "prev_year_diff") \
        .orderBy(F.asc_nulls_first("product_name"), "order_year")


def category_share(fact: DataFrame, products: Keyed) -> DataFrame:
    """Each category's revenue and percentage of all revenue, to two places."""
    per_cat = revenue_by_category(fact, products).select(
        F.col("category").alias("prod_category"), F.col("total_revenue").alias("total_sales"))
    return share_of_total(per_cat, "total_sales", "percent_contribution") \
        .orderBy(F.desc_nulls_last("percent_contribution"), F.asc_nulls_first("prod_category"))


def product_cost_bands(products: DataFrame) -> DataFrame:
    """Current products per cost band, largest first."""
    banded = products.select(band("cost", COST_BANDS, COST_BAND_DEFAULT).alias("cost_range"))
    return _count_by(banded, "cost_range", "total_products")


def customer_spend(fact: DataFrame) -> DataFrame:
    """Per customer key: total spend and months between first and last dated order."""
    return fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"))


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per spend segment; facts without a customer add nothing to the count."""
    seg = customer_spend(fact).select(
        "customer_key", spend_segment("lifespan", "spending").alias("cust_segment"))
    return seg.groupBy("cust_segment").agg(F.count("customer_key").alias("total_cust")) \
        .orderBy(F.desc("total_cust"), "cust_segment")

