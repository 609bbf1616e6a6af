"""Shifts in the values of columns between two loads, from small summaries of each.

A summary holds for every column about ``GRID`` of its values, in order, with the
exact share of values up to each.  Between two of them lies less than 1 / ``GRID``
of all values.  A load is read once for its summary; comparing two loads reads
only their summaries.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 400
VALUES_PER_RANGE = 1_000_000
_COLUMN = ["table_name", "column_name"]
_VALUE = ["number", "text"]


def _counted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """How often each value occurs: whole numbers as such, everything else as text of the same order."""
    def melted(table: str, df: DataFrame) -> DataFrame:
        whole = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint")}
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"), (F.col(c) if c in whole else F.lit(None)).cast("bigint").alias("number"),
            (F.lit(None) if c in whole else F.col(c)).cast("string").alias("text")) for c in df.columns])
        return df.select(F.lit(table).alias("table_name"), F.inline(cells))

    cells = reduce(DataFrame.union, [melted(t, df) for t, df in tables.items()])
    return cells.groupBy(*_COLUMN, *_VALUE).agg(F.count("*").alias("n"))


def summarize_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column and value kept: table_name, column_name, rows, nulls, number or text, and the share ``upto`` it.

    Values are sorted in ranges, so that no task holds all values of a column.
    A column without values has one row without a value.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = _counted_values(tables).checkpoint()
    ranges = max(1, math.ceil(counts.count() / VALUES_PER_RANGE))
    ranged = counts.where("number IS NOT NULL OR text IS NOT NULL").repartitionByRange(ranges, *_COLUMN, *_VALUE) \
        .withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("range", *_COLUMN).agg(F.sum("n").alias("size"))
    column = Window.partitionBy(*_COLUMN)
    before = F.sum("size").over(column.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    starts = sizes.select("range", *_COLUMN, before.alias("before"), F.sum("size").over(column).alias("total"))
    within = Window.partitionBy("range", *_COLUMN).orderBy(*_VALUE).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("sum", F.sum("n").over(within)).join(starts, ["range", *_COLUMN]).withColumn("sum", F.col("sum") + F.col("before"))
    step = lambda upto: F.floor(upto * GRID / F.col("total"))
    kept = placed.where(step(F.col("sum")) > step(F.col("sum") - F.col("n"))).select(
        *_COLUMN, *_VALUE, (F.col("sum") / F.col("total")).alias("upto"))
    totals = counts.groupBy(*_COLUMN).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("number").isNull() & F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    columns = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return columns.join(totals, _COLUMN, "left").join(kept, _COLUMN, "left").fillna(0, ["rows", "nulls"])


def column_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each column's rows and NULLs in both summaries, and the ``shift`` of its values.

    ``shift`` is the largest difference, over all values, between the shares of
    values up to it (the Kolmogorov-Smirnov distance), within 2 / ``GRID``; NULL if a
    side has no values.
    """
    sides = before.withColumn("side", F.lit(0)).union(after.withColumn("side", F.lit(1)))
    in_order = Window.partitionBy(*_COLUMN).orderBy(*_VALUE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side: F.coalesce(F.max(F.when(F.col("side") == side, F.col("upto"))).over(in_order), F.lit(0.0))
    of = lambda side, c: F.coalesce(F.max(F.when(F.col("side") == side, F.col(c))), F.lit(0))
    both = (of(0, "rows") > of(0, "nulls")) & (of(1, "rows") > of(1, "nulls"))
    return sides.withColumn("apart", F.abs(share(0) - share(1))).groupBy(*_COLUMN).agg(
        of(0, "rows").alias("rows_before"), of(1, "rows").alias("rows_after"),
        of(0, "nulls").alias("nulls_before"), of(1, "nulls").alias("nulls_after"),
        F.when(both, F.max("apart")).alias("shift"))
