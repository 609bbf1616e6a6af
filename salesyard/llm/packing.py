"""Packing of documents into training sequences of a fixed number of words.

Documents are placed longest first, each into the fullest sequence that still
has room for it and that it does not conflict with.  The open sequences are
kept in order of the room left, each with a bitmap of the sources and the groups
of copies that it can take no more of.  The search starts at the tightest sequence
that is large enough and goes on to roomier ones until a compatible one is
found; a new sequence is opened only if there is none.

A sequence never holds two copies of a text, and holds each source once.  A
source with more documents than there are sequences is spread evenly: a sequence
holds at most its documents over the sequences, rounded up.

Documents longer than a sequence are cut between words; all pieces but the last
fill a sequence alone.  The work is dealt out in shares of about ``SHARE_BYTES``
of text, packed independently, so memory does not depend on the size of the
corpus or of any source.  Shares are hashed, or consecutive stretches of
documents that already have an order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.hashing import word_bounds

CAPACITY = 2048
SHARE_BYTES = 4 * 2**20
SCHEMA = ("share int, sequence bigint, n_words bigint, doc_ids array<bigint>, first_words array<bigint>, "
          "texts array<string>")


def best_fit(lengths: list[int], sources: list, copies: list, capacity: int) -> list[int]:
    """The bin of each item; items must come longest first, none above ``capacity``.

    ``sources`` and ``copies`` name the source and the group of copies of each
    item; None conflicts with nothing.
    """
    at_least = max(1, -(-sum(lengths) // capacity))
    bits: dict[tuple, int] = {}
    several: dict = {}  # how many of a source fit into a bin, if more than one
    for kind, names in (("source", sources), ("copy", copies)):
        counts = pd.Series(names, dtype=object).value_counts()
        for name, n in counts.items():
            if n > 1:
                bits[kind, name] = 1 << len(bits)
            if kind == "source" and n > at_least:
                several[name] = -(-n // at_least)
    taken: Counter = Counter()
    room: list[tuple[int, int]] = []  # (words left, bin), in order
    held: list[int] = []
    out = []
    for length, source, copy in zip(lengths, sources, copies, strict=True):
        of_source, of_copy = bits.get(("source", source), 0), bits.get(("copy", copy), 0)
        mark = of_source | of_copy
        at = bisect_left(room, (length, -1))
        while at < len(room) and held[room[at][1]] & mark:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
        if source in several:
            taken[source, chosen] += 1
            if taken[source, chosen] < several[source]:
                mark = of_copy
        held[chosen] |= mark
        insort(room, (left - length, chosen))
        out.append(chosen)
    return out


def _pack(capacity: int):
    def pack(share: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pieces = []  # words, doc_id, first word, text, source, copies
        for doc, text, source in zip(rows["doc_id"], rows["text"], rows["source"], strict=True):
            data = (text or "").encode()
            starts, _ = word_bounds(np.frombuffer(data, dtype=np.uint8))
            copy = blake2b(b" ".join(data.split()), digest_size=16).digest() if len(starts) else None
            for first in range(0, max(1, len(starts)), capacity):
                begin = starts[first] if first else 0
                end = starts[first + capacity] if first + capacity < len(starts) else len(data)
                pieces.append((min(capacity, len(starts) - first), doc, first, data[begin:end].decode(), source, copy))
        pieces.sort(key=lambda p: (-p[0], p[1] is None, p[1], p[2], p[3]))
        words, docs, firsts, texts, sources, copies = (list(x) for x in zip(*pieces, strict=True))
        found = pd.DataFrame({"sequence": best_fit(words, sources, copies, capacity), "n_words": words, "doc_ids": docs,
                              "first_words": firsts, "texts": texts})
        out = found.groupby("sequence", as_index=False).agg(
            {"n_words": "sum", "doc_ids": list, "first_words": list, "texts": list})
        out.insert(0, "share", share[0])
        return out

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, share_bytes: int = SHARE_BYTES,
                   order: str | None = None) -> DataFrame:
    """One row per packed sequence, named by ``share`` and ``sequence``.

    ``docs`` needs doc_id, text and source; other columns are ignored.  The
    lists doc_ids, first_words (the number of the first word within its
    document) and texts run in step; the pieces of a document, in order, give
    its text back.  Texts with the same words are copies.  NULL texts and texts
    without words take no room but are placed too.

    ``order`` names a column that numbers the documents from 0.  Each share is
    then a stretch of that order, and the shares are returned in order, so a
    mix of sources that holds along the documents holds along the shares.
    """
    size, n = docs.select(F.sum(F.octet_length("text") + 64), F.count("*")).first()
    shares = max(1, -(-(size or 0) // share_bytes))
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)) if order is None \
        else F.floor(F.col(order) / F.lit(max(1, -(-n // shares))))
    rows = docs.select(share.cast("int").alias("share"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text", "source")
    if order is not None:
        rows = rows.repartitionByRange("share")
    return rows.groupBy("share").applyInPandas(_pack(capacity), SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All of ``documents`` packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
