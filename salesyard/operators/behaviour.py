"""How customers buy and what it earns: the sales cube, profit, baskets, order histories and retention.

One customer may hold a large share of all orders.  Histories are therefore
numbered month by month and joined up through one row per customer and month,
so that no task sorts all orders of one customer.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesyard.functions.expressions import month_diff
from salesyard.operators.cleanse import drop_null_rows
from salesyard.operators.gold import star_join
from salesyard.operators.keys import Keyed


# Each dimension of the cube with the flag of rows that sum over it.
CUBE = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}
_SUBSETS = [[d for i, d in enumerate(CUBE) if n >> i & 1] for n in range(2 ** len(CUBE))]


def _orders_in_cube(lines: DataFrame) -> DataFrame:
    """Distinct orders per row of the cube.

    Every order lists the few cells that it has lines in, and counts once in each
    row of the cube that covers one of them.
    """
    def row(kept: list[str]):
        return lambda cell: F.struct(
            *[(cell[d] if d in kept else F.lit(None).cast(lines.schema[d].dataType)).alias(d) for d in CUBE],
            *[F.lit(d not in kept).alias(flag) for d, flag in CUBE.items()])

    cells = drop_null_rows(lines, ["order_number"]).groupBy("order_number").agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
    rows = F.flatten(F.array(*[F.array_distinct(F.transform("cells", row(kept))) for kept in _SUBSETS]))
    return cells.select(F.inline(rows)).groupBy(*CUBE, *CUBE.values()).agg(F.count("*").alias("total_orders"))


def sales_cube(fact: DataFrame, customers: Keyed, products: Keyed) -> DataFrame:
    """Sales, quantity, orders and buyers by year, country and category, with every subtotal.

    A dimension that a row sums over is NULL there and its ``all_`` flag is
    true, which tells a subtotal from a missing value.  Order lines are reduced
    to the cells of the cube once.  Buyers are bitmaps over the dense customer
    keys, which add up from the cells to every subtotal.
    """
    named = star_join(star_join(fact, products, "product_key", ["category"]), customers, "customer_key", ["country"])
    lines = named.withColumn("order_year", F.year("order_date"))
    cells = lines.groupBy(*CUBE, F.bitmap_bucket_number("customer_key").alias("bucket")).agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("buyers"))
    sets = cells.groupingSets([[*kept, "bucket"] for kept in _SUBSETS], *CUBE, "bucket").agg(
        *[F.grouping(d).cast("boolean").alias(flag) for d, flag in CUBE.items()], F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"), F.bitmap_count(F.bitmap_or_agg("buyers")).alias("buyers"))
    totals = sets.groupBy(*CUBE, *CUBE.values()).agg(
        F.sum("sales").cast("long").alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("buyers").alias("total_customers"))
    orders = _orders_in_cube(lines).withColumnsRenamed({c: f"_{c}" for c in (*CUBE, *CUBE.values())})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*CUBE, *CUBE.values())]
    return totals.join(orders, same, "left").select(
        *CUBE, *CUBE.values(), "total_sales", "total_quantity",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "total_customers")


def product_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales and profit per product number, at the cost that was valid on the order date.

    ``sales`` and ``products`` are the silver tables.  Lines are first summed
    per product and day, as one version counts for all of them.  Of several
    valid versions the one that started last counts.  Lines without a valid
    version, amount or quantity have no profit and are counted in
    ``uncosted_lines``.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = drop_null_rows(sales, ["sls_order_dt"]).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum("sls_sales").alias("sales"), F.count("*").alias("lines"), F.count_if(whole).alias("whole_lines"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("whole_sales"),
        F.sum(F.when(whole, F.col("sls_quantity"))).alias("whole_quantity"))
    versions = products.select("prd_key", "prd_start_dt", "prd_end_dt",
                               F.struct("prd_start_dt", "prd_id", "prd_cost").alias("version"))
    day = F.col("sls_order_dt")
    valid = ((F.col("sls_prd_key") == F.col("prd_key"))
             & (F.col("prd_start_dt").isNull() | (F.col("prd_start_dt") <= day))
             & (F.col("prd_end_dt").isNull() | (day <= F.col("prd_end_dt"))))
    version = F.max("version")
    costed = days.join(versions, valid, "left").groupBy(*days.columns).agg(
        version.isNotNull().alias("known"), version["prd_cost"].cast("long").alias("cost"))
    return costed.groupBy(F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number")).agg(
        F.sum("sales").alias("total_sales"),
        F.sum(F.col("whole_sales") - F.col("whole_quantity") * F.col("cost")).alias("profit"),
        F.sum(F.col("lines") - F.when(F.col("known"), F.col("whole_lines")).otherwise(0)).alias("uncosted_lines"))


def products_bought_together(sales: DataFrame, products: DataFrame, lines_per_task: int = 1_000_000) -> DataFrame:
    """Every pair of known products that share an order, with the lift over chance.

    ``sales`` and ``products`` are the silver tables.  Lines are dealt by order
    number once; making them distinct and pairing them reuse that.  A task gets
    about ``lines_per_task`` lines, so its memory does not grow with the table.
    """
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, math.ceil(sales.count() / lines_per_task))
    lines = sales.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("prd_key"))
    baskets = (drop_null_rows(lines, ["order_number"]).join(products.select("prd_key"), "prd_key", "left_semi")
               .repartition(tasks, "order_number").distinct())
    side = lambda name: baskets.select("order_number", F.col("prd_key").alias(name))
    pairs = (side("product_a").join(side("product_b"), "order_number").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = baskets.groupBy("prd_key").agg(F.count("*").alias("orders"))
    for x in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{x}", f"orders_{x}"), f"product_{x}")
    all_orders = baskets.agg(F.count_distinct("order_number")).scalar()
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_order_history(fact: DataFrame) -> DataFrame:
    """Each customer's orders in sequence, with the days since the previous one and the spend so far.

    Orders follow their earliest date, then their number.  Facts without a
    customer, order number or date are left out.
    """
    orders = (drop_null_rows(fact, ["customer_key", "order_number", "order_date"])
              .groupBy("customer_key", "order_number")
              .agg(F.min("order_date").alias("order_date"),
                   F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("order_sales"))
              .withColumn("month", F.trunc("order_date", "month")))
    months = orders.groupBy("customer_key", "month").agg(
        F.count("*").alias("orders"), F.sum("order_sales").alias("sales"), F.max("order_date").alias("last_date"))
    by_month = Window.partitionBy("customer_key").orderBy("month")
    earlier = lambda c: F.coalesce(F.sum(c).over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = months.select("customer_key", "month", earlier("orders").alias("orders_before"),
                           earlier("sales").alias("sales_before"), F.lag("last_date").over(by_month).alias("date_before"))
    within = Window.partitionBy("customer_key", "month").orderBy("order_date", "order_number")
    previous = F.coalesce(F.lag("order_date").over(within), F.col("date_before"))
    return orders.join(before, ["customer_key", "month"]).select(
        "customer_key", "order_number", "order_date",
        (F.col("orders_before") + F.row_number().over(within)).alias("order_sequence"),
        F.date_diff("order_date", previous).alias("days_since_previous"), "order_sales",
        (F.col("sales_before") + F.sum("order_sales").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("running_sales"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-order month buy again in later months, and for how much."""
    monthly = (drop_null_rows(fact, ["customer_key", "order_date"])
               .groupBy("customer_key", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("sales_amount").alias("sales")))
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    active = cohorts.groupBy("cohort_month", month_diff("cohort_month", "month").cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("sales").cast("long").alias("total_sales"))
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "total_sales")


def purchase_sequences(fact: DataFrame, products: Keyed, share: float = 0.01) -> DataFrame:
    """The orders in which at least ``share`` of all customers, and at least two, buy from the subcategories.

    Each entry of a ``sequence`` is bought on a later day than the one before.
    ``customers`` follow it, and ``confidence`` is their share among those who
    follow it without its last entry.  Lines without customer, date or
    subcategory are left out.
    """
    bought = star_join(drop_null_rows(fact, ["customer_key", "order_date"]).select("customer_key", "order_date", "product_key").distinct(),
                       products, "product_key", ["subcategory"])
    days = drop_null_rows(bought, ["subcategory"]).groupBy("customer_key", "order_date").agg(F.collect_set("subcategory").alias("items"))
    histories = days.groupBy("customer_key").agg(F.array_sort(F.collect_list(F.struct("order_date", "items"))).alias("days"))
    histories = histories.select(F.transform("days", lambda d: d["items"]).alias("sequence")).persist()
    customers = histories.count()
    least = max(2, math.ceil(round(customers * share, 6)))
    spans = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(customers, 1)), maxPatternLength=2**31 - 1)
    found = spans.findFrequentSequentialPatterns(histories)
    single = found.where(~F.exists("sequence", lambda items: F.size(items) > 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers"))
    shorter = single.select(F.col("sequence").alias("start"), F.col("customers").alias("started"))
    start = F.slice("sequence", 1, F.size("sequence") - 1)
    return single.where(F.size("sequence") > 1).join(shorter, start == F.col("start")).select(
        "sequence", "customers", (F.col("customers") / F.col("started")).alias("confidence"))
