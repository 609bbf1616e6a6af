"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesyard.plans.storage import shared_root


def new_folder(spark: SparkSession) -> str:
    """The path of a folder that does not exist yet, in the shared checkpoint folder."""
    return shared_root(spark, "steps", spark.sparkContext.applicationId, uuid.uuid4().hex)


SMALL_ROWS = 250_000


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in one partition if it has few ``rows``; Spark then groups and joins it without shuffles.

    Meant for narrow tables such as pairs of ids.
    """
    return df.coalesce(1) if rows <= SMALL_ROWS else df


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns the written table.

    Later steps read files that survive the loss of any executor, and Spark
    knows the table's real size when it plans joins.  The folder carries the
    application's id and may be deleted once the application has ended.
    """
    return stored_with(df)[0]


def stored_with(df: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Like ``stored``; also returns ``rows`` and the named aggregates, taken while writing."""
    spark, seen = df.sparkSession, Observation()
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in totals.items()])
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), seen.get
