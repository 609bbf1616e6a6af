"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it returned, and its result
is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesyard.llm import near_copies, packing, personal_data, quality_rules, source_mix
from salesyard.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of poor quality, by cutoffs learned from the table ``labels``."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of exact and near-copies."""
    return near_copies.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and credentials within the texts."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Numbers the documents in mixed order, repeating those of sources below their target weight."""
    return source_mix.mix_sources(docs).sort("position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences, stretch by stretch of the mixed order."""
    return packing.pack_documents(docs, order="position")


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
