"""Dense surrogate keys (1..n in a global order) without a single-partition sort.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into one task.
Here Spark range-partitions the rows, and they are written once to the shared
checkpoint folder together with the number of their range and their place in it.
Each range starts after the rows of the ranges before it.  The plan has the
same size for any number of ranges, and a task that runs again reads the
same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Keyed(NamedTuple):
    """A numbered frame and its row count (the count bounds later broadcasts)."""

    df: DataFrame
    rows: int


def add_surrogate_key(df: DataFrame, order: Sequence[str], name: str, rows_per_range: int = 1_000_000) -> Keyed:
    """Numbers the rows of ``df`` 1..n by ``order`` ascending, NULLs first.

    ``order`` should make rows unique (add tie-breaking columns); rows equal
    on all of it receive consecutive numbers in an unspecified order.  The new
    column comes first.  Runs one count, and a checkpoint for more than
    ``rows_per_range`` rows.  Counting, finding the ranges and dealing the rows
    read them from a cache, so that joins behind ``df`` run only once.
    """
    cached_here = df.storageLevel == StorageLevel.NONE
    if cached_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _numbered(df, order, name, rows_per_range)
    finally:
        if cached_here:
            df.unpersist()


def _numbered(df: DataFrame, order: Sequence[str], name: str, rows_per_range: int) -> Keyed:
    rows = df.count()
    ranges = max(1, math.ceil(rows / rows_per_range))
    by = [F.col(c).asc_nulls_first() for c in order]
    if ranges == 1:
        numbered = df.withColumn(name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*by)).cast("long"))
        return Keyed(numbered.select(name, *df.columns), rows)
    # The id of a row is its place in the sorted range, below the 33rd bit.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    ranged = df.repartitionByRange(ranges, *by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("_range"), place.alias("_place")).checkpoint()
    # One row for each million rows of the table.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_range", before.alias("_before")))
    numbered = ranged.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_place") + 1)
    return Keyed(numbered.select(name, *df.columns), rows)
