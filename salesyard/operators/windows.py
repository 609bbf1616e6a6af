"""Row selection and ordered calculations: latest version, validity, running measures.

Where a calculation can be phrased as an aggregate, it is: an aggregate is
combined map-side before the shuffle, so a key holding a third of all rows
costs one partial row per input partition instead of one oversized task.
Windows are used where the result needs neighbouring rows (lead/lag) or where
the input is already aggregated to a handful of rows (one per month or year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesyard.functions.expressions import int_div, percent_of

_FAR = 1 << 62


def _descending_rank(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is ``c`` descending with NULLs last."""
    if isinstance(dtype, T.DateType):
        v = F.unix_date(c).cast("long")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        v = c.cast("long")
    else:
        raise TypeError(f"descending order is supported for dates and integers, not {dtype}")
    return F.coalesce(-v, F.lit(_FAR))


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str],
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keeps one row per key: the newest by ``newest_first`` (NULL dates lose).

    Ties on the dates go to the row that is smallest on ``tie_break`` (default:
    every other column in order), NULLs first, text by code point, so the
    result does not depend on partitioning or input order.

    This is a ``min`` over a struct, i.e. an ordinary aggregate, so Spark
    combines it map-side: a key with very many versions never lands whole in
    one task.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    others = [c for c in df.columns if c not in keys]
    if tie_break is None:
        tie_break = [c for c in others if c not in newest_first]
    order = ([_descending_rank(F.col(c), types[c]).alias(f"_o{i}") for i, c in enumerate(newest_first)]
             + [F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_break)])
    # Tie-breaking columns are in the struct already; carrying them twice would double its size.
    place = {c: f"_t{i}" for i, c in enumerate(tie_break)}
    rest = [F.col(c).alias(f"_r{i}") for i, c in enumerate(others) if c not in place]
    place = {c: f"_r{i}" for i, c in enumerate(others)} | place
    out = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_best"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{place[c]}").alias(c) for c in df.columns])


def close_validity(df: DataFrame, keys: Sequence[str], start: str, order_tail: Sequence[str],
                   end_name: str) -> DataFrame:
    """Sets each version's end to the next version's start minus one day.

    Versions are ordered by ``start`` (NULL first) and then ``order_tail``;
    the last version of a key stays open (NULL end).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(),
                                          *[F.col(c).asc_nulls_first() for c in order_tail])
    return df.withColumn(end_name, F.date_sub(F.lead(F.col(start)).over(w), 1))


def running_total(df: DataFrame, measure: str, order_by: str, name: str) -> DataFrame:
    """Cumulative sum in ``order_by`` order over an already aggregated frame.

    The frame holds one row per period (month, year), so the unpartitioned
    window sees a few hundred rows at most.
    """
    w = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(measure).over(w))


def running_average(df: DataFrame, measure: str, order_by: str, name: str) -> DataFrame:
    """Cumulative truncated mean in ``order_by`` order over an aggregated frame."""
    w = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, int_div(F.sum(measure).over(w), F.count(measure).over(w)))


def share_of_total(df: DataFrame, measure: str, name: str, digits: int = 2) -> DataFrame:
    """Adds each row's percentage of the grand total of ``measure``, rounded.

    The unpartitioned window is meant for aggregated frames (one row per
    category or period); the percentage is exact decimal arithmetic.
    """
    grand = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, percent_of(F.col(measure), grand, digits))


def compare_to_average(df: DataFrame, keys: Sequence[str], measure: str,
                       avg_name: str, diff_name: str) -> DataFrame:
    """Adds the truncated mean of ``measure`` per key and each row's difference from it."""
    w = Window.partitionBy(*keys)
    avg = int_div(F.sum(measure).over(w), F.count(measure).over(w))
    return df.withColumn(avg_name, avg).withColumn(diff_name, F.col(measure) - F.col(avg_name))


def compare_to_previous(df: DataFrame, keys: Sequence[str], order_by: str, measure: str,
                        prev_name: str, diff_name: str) -> DataFrame:
    """Adds the previous row's ``measure`` within the key and the change from it."""
    w = Window.partitionBy(*keys).orderBy(order_by)
    return (df.withColumn(prev_name, F.lag(measure).over(w))
              .withColumn(diff_name, F.col(measure) - F.col(prev_name)))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total order; ties must be broken by ``order``.

    Spark plans this as ``TakeOrderedAndProject``: each partition keeps its own
    top n before a single merge of ``n x partitions`` rows.
    """
    return df.orderBy(*order).limit(n)


def rank_top_n(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    """:func:`top_n` with a gapless 1..n position column."""
    top = top_n(df, order, n)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast("int"))
