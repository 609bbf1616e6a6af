"""Incremental merge of newer customer extracts into the stored silver customers.

A merge only adds: it writes the winning raw row of each customer id it brings
as a new part, then a small commit record that makes the part visible.  Readers
pick the latest version per id over all visible parts.  That choice is
idempotent and order-free, so merging the same extract twice, extracts in any
order, or several at the same time gives the same table, and a merge stopped
at any point changes nothing.

A merge may name its input.  The part then stands for that input's present
state: it is written only if the state is new, and covers the input's part before.

When many unnamed parts have piled up they are compacted: one new part holds the winners
and its commit record names the parts that it covers, which readers then skip.
Covered parts stay on disk for readers that still use them.

Cleansing (trimming, decoding) is applied on read, so ties are always broken
on the raw values, exactly as a full rebuild would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions.expressions import decode_codes, trim_spaces
from salesyard.operators.cleanse import CUSTOMER_GENDER, MARITAL_STATUS
from salesyard.operators.windows import latest_per_key
from salesyard.plans import storage
from salesyard.sources.bronze import BRONZE_SCHEMAS

CUSTOMER_SCHEMA = BRONZE_SCHEMAS["crm_cust_info"]
_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
_COMMIT_SCHEMA = "part string, covers array<string>"
COMPACT_ABOVE = 16


def _latest(raw: DataFrame) -> DataFrame:
    rows = raw.select(*CUSTOMER_SCHEMA.names).where(F.col("cst_id").isNotNull())
    return latest_per_key(rows, ["cst_id"], ["cst_create_date"], _TIES)


def visible_parts(spark: SparkSession, target: str) -> list[str]:
    """The committed parts that no other part covers (one record per merge, so a short list)."""
    commits = f"{target.rstrip('/')}/commits/*"
    if not storage.glob_matches(spark, commits):
        return []
    records = spark.read.schema(_COMMIT_SCHEMA).parquet(commits).collect()
    covered = {part for r in records for part in r["covers"]}
    return sorted(r["part"] for r in records if r["part"] not in covered)


def _add_part(rows: DataFrame, target: str, covers: list[str], part: str | None = None) -> None:
    part, spark = part or uuid.uuid4().hex, rows.sparkSession
    rows.write.parquet(f"{target.rstrip('/')}/parts/{part}")
    spark.createDataFrame([(part, covers)], _COMMIT_SCHEMA).coalesce(1).write \
        .parquet(f"{target.rstrip('/')}/commits/{part}")


def _unnamed(parts: list[str]) -> list[str]:
    return [p for p in parts if "." not in p]


def _stored_rows(spark: SparkSession, target: str, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], CUSTOMER_SCHEMA)
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(*[f"{target.rstrip('/')}/parts/{p}" for p in parts])


def compact_customers(spark: SparkSession, target: str) -> None:
    """Writes the winners of all visible unnamed parts as one part that replaces them."""
    parts = _unnamed(visible_parts(spark, target))
    if len(parts) > 1:
        _add_part(_latest(_stored_rows(spark, target, parts)), target, parts)


def merge_customers(spark: SparkSession, incoming: DataFrame, target: str, compact_above: int = COMPACT_ABOVE) -> None:
    """Merges raw customer rows (bronze columns) into the stored table at ``target``.

    Writes only the incoming rows, except when more than ``compact_above``
    parts have piled up.
    """
    _add_part(_latest(incoming), target, [])
    if len(_unnamed(visible_parts(spark, target))) > compact_above:
        compact_customers(spark, target)


def merge_input(spark: SparkSession, incoming: DataFrame, target: str, name: str, state: str) -> None:
    """Merges the customer rows of the input ``name`` as they are in ``state`` (a text that changes with them).

    Nothing is written if that state is stored already.  Otherwise its rows take
    the place of those that the same input had before; all other parts stay.
    """
    before = [p for p in visible_parts(spark, target) if p.startswith(f"{name}.")]
    if not any(p.startswith(f"{name}.{state}.") for p in before):
        _add_part(_latest(incoming), target, before, f"{name}.{state}.{uuid.uuid4().hex}")


def read_customers(spark: SparkSession, target: str) -> DataFrame:
    """The stored customers, cleansed as in the silver layer (without the load stamp)."""
    raw = _latest(_stored_rows(spark, target, visible_parts(spark, target)))
    return raw.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CUSTOMER_GENDER).alias("cst_gndr"),
        "cst_create_date")
