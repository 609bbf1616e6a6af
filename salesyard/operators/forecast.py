"""Monthly sales continued from their trend and yearly season.

Each category's history is small (one row per month), so categories are
forecast side by side, each by Holt's and Winters' exponential smoothing.  Level,
trend and season start from a least-squares fit of the earlier months; the later
ones are smoothed with the weights that predict them best, month by month.
"""

from __future__ import annotations

import datetime as _dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import lit_date
from salesyard.operators.gold import star_join
from salesyard.operators.keys import Keyed

SEASON = 12
WEIGHTS = [w for w in product((0.0, 0.1, 0.3, 0.6), (0.0, 0.05, 0.2), (0.0, 0.1, 0.3))]


def fitted(history: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Level at the end, monthly trend and season by least squares; less of them for short histories."""
    months, n = np.arange(len(history)), len(history)
    if n < 3:
        return float(history.mean()), 0.0, np.zeros(SEASON)
    columns = [months - (n - 1)]
    columns += [months % SEASON == m for m in range(SEASON)] if n >= 2 * SEASON else [np.ones(n)]
    found = np.linalg.lstsq(np.stack(columns, axis=1).astype(float), history, rcond=None)[0]
    level = float(found[1:].mean())
    return level, float(found[0]), found[1:] - level if n >= 2 * SEASON else np.zeros(SEASON)


def continued(history: np.ndarray, months: int) -> np.ndarray:
    """The next ``months`` values of a monthly series."""
    start = max(2 * SEASON, len(history) - SEASON) if len(history) > 2 * SEASON else len(history)
    first = fitted(history[:start])
    best = None
    for level_weight, trend_weight, season_weight in WEIGHTS:
        (level, trend, season), missed = first, 0.0
        season = season.copy()
        for at in range(start, len(history)):
            error = history[at] - (level + trend + season[at % SEASON])
            missed += error**2
            level += trend + level_weight * error
            trend += level_weight * trend_weight * error
            season[at % SEASON] += (1 - level_weight) * season_weight * error
        if best is None or missed < best[0]:
            best = missed, level, trend, season
    _, level, trend, season = best
    ahead = np.arange(1, months + 1)
    return level + ahead * trend + season[(len(history) - 1 + ahead) % SEASON]


def sales_forecast(fact: DataFrame, products: Keyed, as_of: _dt.date, months: int = 12) -> DataFrame:
    """Each category's expected sales in the ``months`` from that of ``as_of`` on: category, month, forecast_sales.

    The history runs from the category's first month with an order before
    ``as_of`` to the month before; months without orders count as 0.
    """
    this_month = as_of.year * 12 + as_of.month - 1
    number = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("number")
    past = fact.where(F.col("order_date") < lit_date(as_of)).groupBy("product_key", number).agg(F.sum("sales_amount").alias("sales"))
    monthly = star_join(past, products, "product_key", ["category"]).groupBy("category", "number").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["number"].min()
        # A first month that has only begun is all there is of some histories.
        history = np.zeros(max(this_month - first, 1))
        inside = rows["number"] - first < len(history)
        history[(rows["number"] - first)[inside]] = rows["sales"][inside]
        ahead = [_dt.date(n // 12, n % 12 + 1, 1) for n in range(this_month, this_month + months)]
        return pd.DataFrame({"category": rows["category"].iloc[0], "month": ahead, "forecast_sales": continued(history, months)})

    return monthly.groupBy("category").applyInPandas(forecast, "category string, month date, forecast_sales double")
