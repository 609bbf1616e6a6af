"""How likely each customer is to order again, learned from what customers did before.

A model learns from the customers as they were half a year ago and from who of
them has ordered since.  It then judges today's customers.  To measure it, the
same is done half a year earlier, and its estimates are held against the orders
that followed, which it has not seen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import lit_date
from salesyard.operators.cleanse import drop_null_rows

MONTHS = 6
_TRAITS = ["since_last", "since_first", "days", "days_180", "days_365", "pace"]


def order_days(fact: DataFrame) -> DataFrame:
    """The days on which each customer ordered, once each."""
    return drop_null_rows(fact, ["customer_key", "order_date"]).select("customer_key", "order_date").distinct()


def customers_as_of(days: DataFrame, day: _dt.date, months: int = 0) -> DataFrame:
    """Every customer with an order before ``day``, with traits of the order history up to then.

    With ``months``, ``again`` is 1 for those who ordered in that many months from
    ``day`` on, else 0.
    """
    ago, until = F.date_diff(lit_date(day), F.col("order_date")), F.add_months(lit_date(day), months)
    earlier = F.when(ago > 0, ago)
    later = [F.max(F.when(ago <= 0, 1.0).otherwise(0.0)).alias("again")] if months else []
    traits = days.where(F.col("order_date") < until).groupBy("customer_key").agg(
        F.min(earlier).alias("since_last"), F.max(earlier).alias("since_first"), F.count(earlier).alias("days"),
        F.count_if(earlier <= 180).alias("days_180"), F.count_if(earlier <= 365).alias("days_365"), *later).where("days > 0")
    pace = F.col("days") * 180 / F.greatest(F.col("since_first"), F.lit(180))
    return traits.withColumn("pace", pace).select(
        "customer_key", *[F.log1p(t).alias(t) for t in _TRAITS], *(["again"] if months else []))


def _months_before(day: _dt.date, months: int) -> _dt.date:
    month = day.year * 12 + day.month - 1 - months
    return _dt.date(month // 12, month % 12 + 1, min(day.day, 28))


def repeat_purchase_chance(days: DataFrame, as_of: _dt.date, months: int = MONTHS) -> DataFrame:
    """Every customer with an order before ``as_of`` and the chance of another in the ``months`` from then on.

    ``days`` comes from :func:`order_days`; orders from ``as_of`` on are not used.
    Without any earlier customer to learn from, the chance is one half.
    """
    return _with_chance(customers_as_of(days, as_of), days, as_of, months).select("customer_key", "chance")


def _with_chance(customers: DataFrame, days: DataFrame, as_of: _dt.date, months: int) -> DataFrame:
    """``customers`` as of ``as_of`` with their ``chance``, learned from the orders before that day."""
    before = _months_before(as_of, months)
    if days.where(F.col("order_date") < lit_date(before)).isEmpty():
        return customers.withColumn("chance", F.lit(0.5))
    known = customers_as_of(days.where(F.col("order_date") < lit_date(as_of)), before, months).persist()
    traits = VectorAssembler(inputCols=_TRAITS, outputCol="traits").transform(known)
    # Training reads its rows several times; without the cache each time would shuffle all days again.
    model = LogisticRegression(featuresCol="traits", labelCol="again", regParam=1e-4).fit(traits)
    known.unpersist()
    score = sum((F.col(t) * float(w) for t, w in zip(_TRAITS, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return customers.withColumn("chance", 1 / (1 + F.exp(-score)))


def measured_chance(days: DataFrame, as_of: _dt.date, months: int = MONTHS) -> DataFrame:
    """How the estimates made ``months`` before ``as_of`` held: customers, mean_chance, ordered, ordered_of_best.

    ``ordered`` is the share of customers who did order, ``ordered_of_best`` that of
    the tenth with the highest chance.
    """
    day = _months_before(as_of, months)
    customers = customers_as_of(days.where(F.col("order_date") < lit_date(as_of)), day, months)
    held = _with_chance(customers, days, day, months)
    limit = held.agg(F.percentile_approx("chance", 0.9, 10_000).alias("limit"))
    return held.join(F.broadcast(limit)).agg(
        F.count("*").alias("customers"), F.avg("chance").alias("mean_chance"), F.avg("again").alias("ordered"),
        F.avg(F.when(F.col("chance") >= F.col("limit"), F.col("again"))).alias("ordered_of_best"))
