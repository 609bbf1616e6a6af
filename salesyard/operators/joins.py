"""Equi-joins of the warehouse: enrichment, key lookup and orphan search.

Every join in the model is a left outer equi-join on one column.  A lookup
side is broadcast only when its row count is known and under a limit; beyond
that the join is shuffled, and keys that dominate the large side are split
over many tasks (by adaptive execution's skew join, or by salting where that
is off) so that no single task receives a third of the fact table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is ever broadcast: in rows, and in estimated bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Estimated bytes per value by type name when sizing a broadcast; text is counted generously.
_VALUE_BYTES = {"string": 48, "bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8,
                "float": 4, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "boolean": 1}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """An estimate of ``rows`` rows of ``df`` held in memory (unknown types count 64 bytes)."""
    per_row = 16 + sum(_VALUE_BYTES.get(f.dataType.simpleString(), 64) for f in df.schema.fields)
    return rows * per_row


def dealt(df: DataFrame, *keys: str, rows: int | None = None, rows_per_task: int = 500_000) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need, counted unless ``rows`` is given.

    A task gets about ``rows_per_task`` rows.  Grouping by ``keys`` then takes no
    further shuffle, and no more memory in a task however large the table is.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task)), *keys)


def folded_key(column) -> Column:
    """A text key compared the way the source systems compare it: case and trailing spaces ignored."""
    c = F.col(column) if isinstance(column, str) else column
    return F.upper(F.rtrim(c))


def enrich(master: DataFrame, lookup: DataFrame, master_key: str, lookup_key: str,
           fold_case: bool = False) -> DataFrame:
    """Left-joins lookup attributes onto every master row.

    Keys match exactly, or with ``fold_case`` ignoring case and trailing
    spaces.  A repeated lookup key yields one row per match; no match gives
    NULLs.  The lookup's key column is not kept.
    """
    lk = folded_key(lookup_key) if fold_case else F.col(lookup_key)
    right = lookup.withColumn("_lk", lk).drop(lookup_key)
    mk = folded_key(master[master_key]) if fold_case else master[master_key]
    return master.join(right, mk == right["_lk"], "left").drop("_lk")


def hot_key_rows(df: DataFrame, key: str, share: float = 0.02, sample_rows: int = 200_000,
                 seed: int = 11) -> dict:
    """Keys holding at least ``share`` of the rows, with their estimated row counts.

    Estimated from a sample of about ``sample_rows`` rows; at most
    ``1 / share`` keys can qualify, so the result is bounded.
    """
    rows = df.count()
    if rows == 0:
        return {}
    fraction = min(1.0, sample_rows / rows)
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    seen = max(1, int(rows * fraction))
    found = (sample.groupBy(key).count()
             .where(F.col("count") >= F.lit(max(2, int(share * seen))))
             .collect())
    return {r[0]: int(r[1] / fraction) for r in found}


def hot_keys(df: DataFrame, key: str, share: float = 0.02, sample_rows: int = 200_000,
             seed: int = 11) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a sample."""
    return list(hot_key_rows(df, key, share, sample_rows, seed))


def salt_count(hot_rows: dict, rows_per_task: int) -> int:
    """Tasks to spread the hottest key over so that each gets about ``rows_per_task`` rows."""
    largest = max(hot_rows.values(), default=0)
    return max(2, -(-largest // max(1, rows_per_task)))


def adaptive_skew_join(spark) -> bool:
    """True when adaptive execution will split skewed shuffle-join partitions at run time."""
    on = lambda key: str(spark.conf.get(key, "true")).lower() == "true"
    return on("spark.sql.adaptive.enabled") and on("spark.sql.adaptive.skewJoin.enabled")


def lookup_left(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                dim_rows: int | None = None, salts: int | None = None,
                rows_per_task: int = 2_000_000,
                broadcast_limit: int = BROADCAST_ROW_LIMIT, fold_case: bool = False,
                skew: str = "auto") -> DataFrame:
    """Left-joins ``dim`` (already projected to the wanted columns) onto ``fact``.

    With ``dim_rows`` known and within ``broadcast_limit`` (and its estimated
    size within ``BROADCAST_BYTE_LIMIT``) the dimension is broadcast and the
    fact is never shuffled.  Otherwise the join is shuffled.  If a task's
    share of a dimension of known size is within that byte limit, it is hashed,
    so that the fact streams past it and is not sorted in memory.
    Hot keys are split across tasks: by adaptive execution's skew join
    when the session has it on (``skew="auto"``, no extra pass over the
    fact), or by salting (``skew="salt"``, or "auto" with it off): keys found
    hot in a sample of the fact are spread over ``salts`` tasks (by default
    enough for about ``rows_per_task`` rows of the hottest key each), their
    dimension rows are replicated to each, and all other keys join normally.
    With ``fold_case`` text keys match ignoring case and trailing spaces.
    """
    if fold_case:
        keyed = fact.withColumn("_fk", folded_key(fact_key))
        dim = dim.withColumn(dim_key, folded_key(dim_key))
        return lookup_left(keyed, dim, "_fk", dim_key, dim_rows, salts, rows_per_task,
                           broadcast_limit, skew=skew).drop("_fk")
    right = dim.withColumnRenamed(dim_key, "_dk")
    if (dim_rows is not None and dim_rows <= broadcast_limit
            and estimated_bytes(right, dim_rows) <= BROADCAST_BYTE_LIMIT):
        return fact.join(F.broadcast(right), fact[fact_key] == right["_dk"], "left").drop("_dk")
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if dim_rows is not None and estimated_bytes(right, dim_rows) / tasks <= BROADCAST_BYTE_LIMIT:
        right = right.hint("shuffle_hash")
    if skew == "auto" and adaptive_skew_join(fact.sparkSession):
        return fact.join(right, fact[fact_key] == right["_dk"], "left").drop("_dk")
    hot_rows = hot_key_rows(fact, fact_key)
    if not hot_rows:
        return fact.join(right, fact[fact_key] == right["_dk"], "left").drop("_dk")
    hot = list(hot_rows)
    n = salts if salts is not None else salt_count(hot_rows, rows_per_task)
    # NULL keys match nothing but still share one hash: spread them like a hot key.
    is_hot_fact = F.col(fact_key).isin(hot) | F.col(fact_key).isNull()
    salt = F.when(is_hot_fact, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(n))) \
        .otherwise(F.lit(0))
    left = fact.withColumn("_salt", salt.cast("int"))
    fan = F.when(F.col("_dk").isin(hot), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    right = right.withColumn("_rsalt", F.explode(fan))
    cond = (left[fact_key] == right["_dk"]) & (left["_salt"] == right["_rsalt"])
    return left.join(right, cond, "left").drop("_dk", "_salt", "_rsalt")


def anti_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
              fold_case: bool = False) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent.

    Unlike ``NOT IN``, a NULL parent key hides nothing; NULL child keys are
    left to the NULL checks.  With ``fold_case`` text keys match ignoring
    case and trailing spaces.
    """
    pk = folded_key(parent_key) if fold_case else F.col(parent_key)
    ck = folded_key(child_key) if fold_case else F.col(child_key)
    p = parent.select(pk.alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(p, ck == F.col("_pk"), "left_anti")
