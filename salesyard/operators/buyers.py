"""Distinct buyers of any period, from one small summary per day.

A summary is a HyperLogLog sketch of the day's customers.  Sketches of several
days unite to one of the whole period, in which every customer counts once, so
order lines are read only to summarise their day.  With ``LOG_BUCKETS`` = 14 the
standard error is below 1 %.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesyard.functions.expressions import lit_date
from salesyard.operators.cleanse import drop_null_rows

LOG_BUCKETS = 14


def daily_buyers(fact: DataFrame) -> DataFrame:
    """One row per order date: day and the sketch ``buyers`` of its customers."""
    return drop_null_rows(fact, ["customer_key", "order_date"]).groupBy(F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_key", LOG_BUCKETS).alias("buyers"))


def buyers_between(daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The distinct buyers from ``first`` to ``last``, both included, as one row ``buyers``."""
    period = daily.where(F.col("day").between(lit_date(first), lit_date(last)))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers"))


def active_buyers(daily: DataFrame, periods: tuple[int, ...] = (30, 365)) -> DataFrame:
    """For every day with orders the distinct buyers of the last ``periods`` days, that day included.

    Uniting a sketch with itself changes nothing, so two overlapping stretches
    can make up a period.  Stretches of 1, 2, 4... days are united from two of
    half the length.  There is one row per calendar day, however many orders.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days, by_day = calendar.join(daily, "day", "left"), Window.orderBy("day")

    def with_earlier(stretch: str, days_back: int) -> Column:
        earlier = F.lag(stretch, days_back).over(by_day)
        return F.coalesce(F.hll_union(stretch, earlier), F.col(stretch), earlier)

    days, length, wanted = days.withColumn("had_orders", F.col("buyers").isNotNull()), 1, sorted(periods)
    for period in wanted:
        while 2 * length <= period:
            days, length = days.withColumn("buyers", with_earlier("buyers", length)), 2 * length
        whole = with_earlier("buyers", period - length) if period > length else F.col("buyers")
        days = days.withColumn(f"buyers_{period}", F.hll_sketch_estimate(whole).cast("double"))
    return days.where("had_orders").select("day", *[f"buyers_{p}" for p in periods])
