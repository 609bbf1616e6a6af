"""Order lines over time and against each other: unusual amounts and the delivery backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesyard.operators.joins import lookup_left


def unusual_amounts(sales: DataFrame, limit: float = 5.0) -> DataFrame:
    """Order lines whose amount per unit is more than ``limit`` spreads from what their product usually brings.

    ``sales`` is the raw table.  The usual amount is the product's median, the
    spread the median distance from it; one wild price moves neither.  Lines are
    counted per product and amount first, so the medians see each amount once.
    """
    rows = sales.where("sls_prd_key IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity != 0").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity",
        (F.col("sls_sales").cast("double") / F.col("sls_quantity")).alias("unit_amount"))
    amounts = rows.groupBy("sls_prd_key", "unit_amount").agg(F.count("*").alias("n"))
    usual = amounts.groupBy("sls_prd_key").agg(F.percentile("unit_amount", 0.5, F.col("n")).alias("usual_amount"))
    apart = F.abs(F.col("unit_amount") - F.col("usual_amount"))
    limits = amounts.join(usual, "sls_prd_key").groupBy("sls_prd_key").agg(
        F.first("usual_amount").alias("usual_amount"), F.percentile(apart, 0.5, F.col("n")).alias("spread"))
    return lookup_left(rows, limits, "sls_prd_key", "sls_prd_key").where(apart > limit * F.col("spread"))


def daily_backlog(sales: DataFrame) -> DataFrame:
    """For every day the lines, orders and sales that were ordered but not yet shipped.

    ``sales`` is the silver table.  A line is open from its order date to the
    day before it ships.  Only the changes of each day are counted, and summed up
    over the calendar.  An order is open while any of its lines is: its lines'
    periods are united first, one row per start.
    """
    lines = sales.where("sls_order_dt < sls_ship_dt").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("opened"),
        F.col("sls_ship_dt").alias("closed"), F.coalesce("sls_sales", F.lit(0)).cast("long").alias("sales"))
    starts = lines.where("order_number IS NOT NULL").groupBy("order_number", "opened").agg(F.max("closed").alias("closed"))
    before = Window.partitionBy("order_number").orderBy("opened").rowsBetween(Window.unboundedPreceding, -1)
    # Each start brings only the time that no earlier line of the order has covered.
    fresh = starts.withColumn("opened", F.greatest("opened", F.max("closed").over(before))).where("opened < closed")

    def changes(df: DataFrame, *amounts):
        up, down = F.lit(1), F.lit(-1)
        return df.select(F.inline(F.array(*[F.struct(F.col(day).alias("day"), *[(a * sign).cast("long").alias(n) for n, a in amounts])
                                            for day, sign in (("opened", up), ("closed", down))])))

    none = F.lit(0)
    moves = changes(lines, ("open_lines", F.lit(1)), ("open_orders", none), ("open_sales", F.col("sales"))).union(
        changes(fresh, ("open_lines", none), ("open_orders", F.lit(1)), ("open_sales", none)))
    names = ["open_lines", "open_orders", "open_sales"]
    days = moves.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", F.date_sub("last", 1))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(days, "day", "left").select("day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names])
