"""Logged conversations, reduced to the longest versions and rendered for training.

Chat logs often hold a snapshot of the whole conversation after every turn, so
most logged conversations only begin a longer one.  Each conversation gets a
rolling hash after every turn, the running total of the hashes of its turns and
their places; the hash after its last turn stands for all of it.  A conversation whose last hash is an earlier hash of another one is a
prefix of it and is dropped by an anti-join.  Of equal conversations the one
with the smallest id stays.  What is left is rendered as one text.

Everything runs as DataFrame operations.  Turns are ordered by number, ties by
role and text, and repeated rows count once.  A NULL role or text counts as
empty text; the two are told apart from each other by their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesyard.llm.stored import stored

TURN = "<|{role}|>\n{text}<|end|>\n"


def prefix_hashes(rows: DataFrame) -> DataFrame:
    """A hash of the first turn, the first two turns, and so on: conv_id, place (from 1), n_turns, hash.

    The hash is 128 bits wide: two totals with different seeds.  Each
    conversation is read once in order, however many turns it has.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns, whole = Window.partitionBy("conv_id").orderBy("said"), Window.partitionBy("conv_id")
    so_far = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", said.alias("said"))
    rows = rows.withColumn("new", (~F.col("said").eqNullSafe(F.lag("said").over(turns))).cast("int"))
    rows = rows.where("new = 1").withColumn("place", F.row_number().over(turns))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "place", "said.role", F.lit(seed), "said.text").cast("decimal(20,0)")).over(so_far)
    return rows.select("conv_id", "place", F.count("*").over(whole).alias("n_turns"),
                       F.struct(total(1).alias("a"), total(2).alias("b")).alias("hash"))


def render(turns: Column, turn: str = TURN) -> Column:
    """All turns as one text, each in the form ``turn``."""
    before, rest = turn.split("{role}")
    between, after = rest.split("{text}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def conversations_of(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its ordered turns."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def maximal_conversations(rows: DataFrame, turn: str = TURN) -> DataFrame:
    """The rendered conversations that begin no longer one: conv_id, n_turns, text.

    ``rows`` has conv_id, turn, role and text, one row per turn; other columns
    are ignored.  Turns without conv_id cannot be told apart by conversation and
    are left out.
    """
    rows = rows.where(F.col("conv_id").isNotNull())
    hashes = stored(prefix_hashes(rows))
    whole = hashes.where("place = n_turns").groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("place < n_turns").select("hash").distinct()
    kept = stored(whole.join(begun, "hash", "left_anti").select("conv_id"))
    return conversations_of(rows.join(kept, "conv_id", "left_semi")).select(
        "conv_id", F.size("turns").alias("n_turns"), render(F.col("turns"), turn).alias("text"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The maximal conversations of the table ``conversations``, rendered."""
    return maximal_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
