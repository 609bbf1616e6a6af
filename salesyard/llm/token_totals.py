"""Token totals by source, language and tokenizer, kept up to date by changes only.

Totals are never recounted.  A batch of changes holds signed rows: a new document
adds its tokens, a deleted one takes them away, and a revised count does both.
Each batch is summed and stored under its name; the totals are the sum over all
batches.  Committing a batch again, after a failure or by mistake, replaces the
same folder and so changes nothing.  Readers only see batches that were written
in full.

NULL sources and languages are groups of their own.  NULL texts have no tokens.
Every row counts, also if it repeats another.  Texts may be of any length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.stored import new_folder
from salesyard.plans.storage import glob_matches, is_complete

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
ESTIMATED_BYTES = 4
LONG_SPACE = 1000
# What the pattern counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KEYS = ("source", "lang", "tokenizer")


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of ``text``.

    The pattern matcher overflows on very long runs of white space, so these are
    encoded apart.  As in the pattern, the last character of a run belongs to
    the text that follows.
    """
    total, at = 0, 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{LONG_SPACE},}}", text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and the tokens of each text.

    ``vocabulary`` is the path of a rank file that the driver can read; its
    content, a few hundred kilobytes, is broadcast.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks.value)
        for b in batches:
            yield b.drop(columns="text").assign(tokens=[token_count(encoding, t or "") for t in b["text"]])

    name = os.path.splitext(os.path.basename(vocabulary))[0]
    return docs.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "text").mapInPandas(
        count, "doc_id bigint, source string, lang string, tokenizer string, tokens bigint")


def estimate_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Like ``count_tokens``, from the size of the texts alone."""
    tokens = F.coalesce(F.ceil(F.octet_length("text") / ESTIMATED_BYTES), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens"))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """The signed rows that turn the counts ``before`` into ``after``; None stands for no documents.

    Rows that both have cancel out when a batch is summed, so no join is needed.
    """
    signed = lambda rows, sign: rows.select(*KEYS, (sign * F.col("tokens")).alias("tokens"), F.lit(sign).alias("documents"))
    parts = [signed(rows, sign) for rows, sign in ((before, -1), (after, 1)) if rows is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit(changed: DataFrame, root: str, batch: str) -> bool:
    """Stores the sums of one batch under its name; False if that batch was committed before."""
    path = f"{root}/batch={batch}"
    if is_complete(changed.sparkSession, path):
        return False
    sums = changed.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
    sums.where("tokens != 0 OR documents != 0").write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents by source, lang and tokenizer over all committed batches."""
    schema = "source string, lang string, tokenizer string, tokens bigint, documents bigint"
    if not glob_matches(spark, f"{root}/batch=*/_SUCCESS"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{root}/batch=*")
    return (rows.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
            .where("documents != 0 OR tokens != 0"))


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of the table ``documents``: estimates first, then revised to exact counts.

    ``vocabulary`` defaults to a file in the folder that TOKENIZER_DIR names.
    """
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_folder(spark)
    exact = count_tokens(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    estimate = estimate_tokens(docs, os.path.splitext(os.path.basename(vocabulary or VOCABULARY))[0])
    commit(changes(None, estimate), root, "estimated")
    commit(changes(estimate, exact), root, "counted")
    return totals(spark, root)
