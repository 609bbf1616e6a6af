"""Removal of passages that repeat text of an earlier document.

A passage is a window of ``WINDOW`` words.  Looking up every window of a corpus
would move several times the corpus, so the search works in levels, each about
twice as long as the one before.  The first level has windows of half the
length, and of these only the one with the smallest hash in each full window:
equal passages pick the same one.  Only full windows around a half that occurs
in several documents are looked up at the second level.  Without candidates
the search stops.

A window's words are removed if its word sequence also starts in a document
with a smaller id.  Windows are judged on the texts as they came in.  NULL texts
have no words.  Rows that repeat a doc_id are judged as one document each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.hashing import windows, word_bounds, word_hashes
from salesyard.llm.stored import stored

WINDOW = 13
_KEYS = "key bigint, doc_id bigint"
_CLEANED = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def halves(words: np.ndarray, window: int) -> np.ndarray:
    """For each full window the smallest hash among its windows of half the length."""
    half = (window + 1) // 2
    if len(words) < window:
        return words[:0]
    least, size, wanted = windows(words, half), 1, window - half + 1
    while size < wanted:
        step = min(size, wanted - size)
        least, size = np.minimum(least[:len(least) - step], least[step:]), size + step
    return least


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys of a text; neighbours are mostly equal and go first."""
    return np.unique(keys[np.r_[True, keys[1:] != keys[:-1]]]) if len(keys) else keys


def _repeated_at(keys: DataFrame) -> DataFrame:
    """doc_id and the keys that several documents have, with the first such document.

    ``keys`` has key and doc_id.  The first documents come from a grouped
    minimum, so a key that a third of all documents share does not meet in one task.
    """
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return keys.join(stored(shared.select("key", "first")), "key")


def _per_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _among(values: np.ndarray, keys) -> np.ndarray:
    return np.isin(values, np.asarray(keys, dtype=np.int64).view(np.uint64))


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document doc_id, n_words, n_removed and the text that is left.

    The words left are joined by single spaces.  ``docs`` needs doc_id and
    text; other columns are ignored.  It is read three times, so store it first
    if it takes long to compute.
    """
    def key_rows(docs: pd.Series, keys: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"key": np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64),
                             "doc_id": np.repeat(docs.to_numpy(), [len(k) for k in keys])})

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield key_rows(b["doc_id"], [_distinct(halves(word_hashes(t), window)) for t in b["text"]])

    def second_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, keys in zip(b["text"], b["keys"], strict=True):
                words = word_hashes(text)
                out.append(_distinct(windows(words, window)[_among(halves(words, window), keys)]))
            yield key_rows(b["doc_id"], out)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, text, keys in zip(b["doc_id"], b["text"], b["keys"], strict=True):
                data = (text or "").encode()
                starts, ends = word_bounds(np.frombuffer(data, dtype=np.uint8))
                gone = np.zeros(len(starts) + 1, dtype=np.int64)
                if keys is not None and len(keys):
                    hits = np.flatnonzero(_among(windows(word_hashes(text), window), keys))
                    np.add.at(gone, hits, 1)
                    np.add.at(gone, hits + window, -1)
                left = np.cumsum(gone)[:-1] == 0
                kept = b" ".join([data[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist(), strict=True)])
                rows.append((doc, len(starts), int((~left).sum()), kept.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    texts = docs.select("doc_id", "text")
    near = _per_document(_repeated_at(texts.mapInPandas(first_level, _KEYS)))
    # Only keys are stored between the levels; the texts are read again from where they came.
    level = stored(texts.join(near, "doc_id").mapInPandas(second_level, _KEYS))
    found = _per_document(_repeated_at(level).where("doc_id > first"))
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "keys").mapInPandas(clean, _CLEANED)


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every row of ``documents``."""
    left = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
