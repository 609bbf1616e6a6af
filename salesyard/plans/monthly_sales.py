"""Cleansed order lines stored by order month, to which newer drops are added.

A drop becomes a part of its own with one folder per month that it has lines in,
so no stored file is touched and no other month grows.  A part counts once its
write has committed.  The drop's identity is in the part's name: a drop that is
there already is not written again.  Queries for a range of days read only the
folders of its months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions.expressions import lit_date
from salesyard.plans import storage

BASE = "base"


def _parts(spark: SparkSession, root: str) -> list[str]:
    """The names of all complete parts in the order of their arrival, such as ``0002-<drop>``."""
    return sorted(storage.complete_folders(spark, f"{root.rstrip('/')}/part=*"))


def add_lines(spark: SparkSession, lines: DataFrame, root: str, name: str) -> int:
    """Stores silver order lines as the part ``name`` unless it is there; returns its number, from 0."""
    parts = _parts(spark, root)
    for number, part in enumerate(parts):
        if part.split("-", 1)[1] == name:
            return number
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    # Lines of one month are gathered, and a large month is spread over several files.
    gathered = lines.select("*", month).hint("rebalance", F.col("order_month"))
    gathered.write.mode("overwrite").partitionBy("order_month").parquet(f"{root.rstrip('/')}/part={len(parts):04d}-{name}")
    return len(parts)


def read_lines(spark: SparkSession, root: str, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The stored lines with their ``order_month`` and ``part``, all or those ordered from ``first`` to ``last``."""
    root = root.rstrip("/")
    lines = spark.read.option("basePath", root).parquet(*[f"{root}/part={p}" for p in _parts(spark, root)])
    lines = lines.withColumn("order_month", F.col("order_month").cast("date"))
    if first:
        lines = lines.where((F.col("order_month") >= lit_date(first.replace(day=1))) & (F.col("sls_order_dt") >= lit_date(first)))
    if last:
        lines = lines.where((F.col("order_month") <= lit_date(last)) & (F.col("sls_order_dt") <= lit_date(last)))
    return lines


def months_of_drop(spark: SparkSession, root: str, number: int) -> DataFrame:
    """Per month the lines stored before part ``number``, the lines it added, and the sales of both.

    Lines without an order date have the month NULL.
    """
    part = F.substring_index("part", "-", 1).cast("int")
    lines = read_lines(spark, root).where(part <= number)
    return lines.groupBy("order_month").agg(
        F.count_if(part < number).alias("rows_before"), F.count_if(part == number).alias("rows_added"),
        F.sum("sls_sales").cast("long").alias("total_sales"))
