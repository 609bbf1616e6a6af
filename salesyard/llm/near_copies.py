"""Near-copies of documents, found by Order MinHash and confirmed by alignment.

A text is a sequence of five-word shingles; the second, third... occurrence of
a shingle counts as a shingle of its own.  Each of ``SKETCHES`` hash functions
picks the ``PICKED`` smallest shingles of a text and keeps them in text order,
so two texts agree on a sketch only if they share these shingles in the same
order: the sketch follows edit similarity, not just overlap.  Texts that agree
on three sketches form a group of candidates; there are ``BANDS`` choices of
three, and a pair at the similarity limit agrees on about ten of them.

Candidates are confirmed by aligning their shingle sequences within a diagonal
band as wide as a similar pair can shift.  The similarity is the number of
aligned shingles over all shingles of both texts, and at least ``SIMILARITY``
links them.

Exact copies (same words, whatever the whitespace) are merged first and never
compared.  In every group the text with the most meetings overall stands in the
middle, and the others are compared with it first, so n copies of one original
cost about n comparisons.  Chains of links make one class.

A group is closed once all its texts are in one class.  In all other groups
every text is compared with every text of another class, in blocks: links found
in one block close groups before the next.  There is no limit on the number of
blocks.

Texts that share only a common passage also meet in groups, which can be large
although no pair is similar.  The texts of large groups are therefore grouped
anew by their rarest shingles.  A similar pair shares at least ``SIMILARITY`` of
either text's shingles, so it also shares one of the rarest remaining part and
one more: no similar pair is parted.  How many shingles follow the first shared
one limits how similar two texts can be; pairs that cannot reach the limit are
not aligned.

Texts of fewer than five words match only exact copies.  NULL texts and texts
without words match nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.components import components
from salesyard.llm.hashing import mix, occurrence_labelled, windows, word_hashes
from salesyard.llm.stored import stored, stored_with

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
PICKED = 2
BANDS = 40
LARGE_GROUP = 32
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, SKETCHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = np.uint64(0x9FB21C651E98DF25)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One hash per hash function: of the text's smallest shingles, in text order."""
    rows = np.empty(SKETCHES, dtype=np.uint64)
    block = max(1, 2**18 // len(shingles))
    for at in range(0, SKETCHES, block):
        keys = (shingles ^ _SEEDS[0, at:at + block, None]) * _SEEDS[1, at:at + block, None]
        keys ^= keys >> np.uint64(31)
        line = np.arange(len(keys))
        picked = []
        for _ in range(min(PICKED, len(shingles))):
            least = keys.argmin(axis=1)
            picked.append(least)
            keys[line, least] = np.uint64(2**64 - 1)
        value = np.zeros(len(keys), dtype=np.uint64)
        for least in np.sort(np.stack(picked), axis=0):
            value = mix(value * _ORDER + shingles[least])
        rows[at:at + block] = value
    return rows.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the best in-order alignment of two shingle sequences reaches ``similarity``.

    Shingles within a text are distinct, so the alignment is the longest
    increasing run of matching positions inside the band.
    """
    total = len(a) + len(b)
    needed = similarity * total / (1 + similarity)  # matches m with m / (total - m) = similarity
    if min(len(a), len(b)) < needed - 1e-9:
        return False
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(left)
    left, right = left[order], right[order]
    right = right[np.abs(left - right) <= max(len(a), len(b)) - needed]
    if len(right) < needed - 1e-9:
        return False
    if (np.diff(right) > 0).all():
        return True
    tails: list[int] = []
    for x in right.tolist():
        at = bisect_left(tails, x)
        tails[at:at + 1] = [x]
    return len(tails) >= needed - 1e-9


def _shingles(text: str) -> np.ndarray:
    return occurrence_labelled(windows(word_hashes(text), SHINGLE))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            words = word_hashes(text)
            if len(words):
                shingles = occurrence_labelled(windows(words, SHINGLE))
                rows.append((doc, blake2b(words.tobytes(), digest_size=16).digest(),
                             sketch(shingles) if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "digest", "sketches"])


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Half of each hash is enough to align two texts and halves what is moved.
        halves = [(_shingles(t) >> np.uint64(32)).astype(np.uint32).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "size": [len(h) // 4 for h in halves], "shingles": halves})


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    read = lambda x: occurrence_labelled(np.frombuffer(x, dtype=np.uint32).astype(np.uint64))
    for batch in batches:
        same = [aligned(read(x), read(y)) for x, y in zip(batch["x"], batch["y"], strict=True)]
        yield batch.loc[same, ["a", "b"]]


def _compare(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """The pairs of doc_id and first whose texts align, as a and b."""
    x = sequences.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sequences.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.toDF("a", "b").join(y, "b").join(x, "a").mapInPandas(_confirmed, "a bigint, b bigint")


def _bands(sketches: Column) -> Column:
    """The keys of a text's groups, each made of three sketches."""
    which = lambda c, k: F.pmod(F.xxhash64(F.lit(0), c, F.lit(k)), F.lit(SKETCHES)).cast("int")
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda c: F.xxhash64(F.lit(0), c, *[sketches[which(c, k)] for k in range(3)]))


def _single_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, data in zip(batch["doc_id"], batch["shingles"], strict=True):
            shingles = occurrence_labelled(np.frombuffer(data, dtype=np.uint32).astype(np.uint64))
            yield pd.DataFrame({"doc_id": doc, "band": shingles.view(np.int64)})


def rare_groups(sequences: DataFrame) -> DataFrame:
    """Groups of texts that share a rare shingle: band, doc_id, size, rest and early.

    ``size`` counts the text's shingles and ``rest`` those from the shared one
    on, rarest first.  Every similar pair meets in a group in which the shingle
    comes ``early`` enough in its shorter text.
    """
    each = sequences.mapInPandas(_single_shingles, "doc_id bigint, band bigint")
    counted = each.join(each.groupBy("band").agg(F.count("*").alias("n")), "band")
    ordered = counted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "band"))).alias("all"))
    size = F.size("all")
    # So many of the rarest shingles hold one that a similar text shares; fewer do for the shorter of both texts.
    rarest = lambda share: size - F.ceil(size * F.lit(share) - 1e-6) + 1
    placed = F.transform(F.slice("all", F.lit(1), rarest(SIMILARITY).cast("int")), lambda s, at: F.struct(
        s["n"].alias("n"), s["band"].alias("band"), (size - at).alias("rest"),
        (at < rarest(2 * SIMILARITY / (1 + SIMILARITY))).alias("early")))
    return ordered.select("doc_id", size.alias("size"), F.inline(F.filter(placed, lambda s: s["n"] > 1))).select(
        "band", "doc_id", "size", "rest", "early")


def _unsettled(groups: DataFrame, root: DataFrame) -> DataFrame:
    """The groups that hold several classes, with all their rows, the class ``of`` each text and the number ``n`` of texts."""
    known = groups.join(root.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *groups.columns, F.coalesce("component", "doc_id").alias("of"))
    several = known.groupBy("band").agg(F.count("*").alias("n"), F.min("of").alias("low"), F.max("of").alias("high"))
    return known.join(several.where("low != high").select("band", "n"), "band")


def near_copy_links(texts: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Confirmed links (a, b) that connect every group of near-copies, and the group of each linked text.

    ``texts`` has doc_id and text; ``sketches`` has doc_id and sketches, one
    row for each distinct text.  The groups have id and component.
    """
    groups = sketches.select(F.explode(_bands(F.col("sketches"))).alias("band"), "doc_id").distinct()
    groups = stored(groups.join(groups.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    met = stored(groups.groupBy("doc_id").agg(F.sum("n").alias("met")))
    sequences = stored(texts.join(met, "doc_id", "left_semi").mapInPandas(_sequences, "doc_id bigint, size int, shingles binary"))
    middle = groups.join(met, "doc_id").groupBy("band").agg(F.max(F.struct("met", "doc_id")).alias("middle"))
    outer = F.explode(F.array_distinct(F.array(F.max("middle"), F.min("middle")))).alias("middle")
    pairs = groups.join(middle, "band").groupBy("doc_id").agg(outer).select("doc_id", F.col("middle.doc_id").alias("first"))
    links = stored(_compare(pairs.where("doc_id != first"), sequences))
    root = components(links)
    groups = stored(_unsettled(groups.select("band", "doc_id"), root))
    large, seen = stored_with(groups.where(F.col("n") > LARGE_GROUP).select("doc_id").distinct())
    groups = groups.where(F.col("n") <= LARGE_GROUP).join(sequences.select("doc_id", "size"), "doc_id").select(
        "band", "doc_id", "size", F.col("size").alias("rest"), F.lit(True).alias("early"))
    if seen["rows"]:
        groups = groups.union(stored(rare_groups(sequences.join(large, "doc_id", "left_semi"))))
    done, upto = 0, 1
    while True:
        blocks = F.ceil(F.col("n") / LARGE_GROUP)
        open_, seen = stored_with(_unsettled(groups, root).where(blocks > done)
                                  .withColumn("block", F.pmod(F.xxhash64("doc_id", "band"), blocks)))
        if not seen["rows"]:
            return links, root
        x, y = open_.alias("x"), open_.where((F.col("block") >= done) & (F.col("block") < upto)).alias("y")
        # Each pair once: when the block of its earlier text has its turn.
        once = F.struct("x.block", "x.doc_id") > F.struct("y.block", "y.doc_id")
        most, total = F.least("x.rest", "y.rest"), F.col("x.size") + F.col("y.size")
        similar = most >= total * F.lit(SIMILARITY / (1 + SIMILARITY)) - 1e-6
        early = F.when(F.col("x.size") < F.col("y.size"), F.col("x.early")).otherwise(F.col("y.early"))
        pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.of") != F.col("y.of")) & once & similar & early)
        pairs = pairs.select(F.greatest("x.doc_id", "y.doc_id"), F.least("x.doc_id", "y.doc_id")).distinct()
        found, seen = stored_with(_compare(pairs, sequences))
        if seen["rows"]:
            links = links.union(found)
            root = components(root.union(found).toDF("a", "b"))
        groups, done, upto = open_.select("band", "doc_id", "size", "rest", "early"), upto, 4 * upto


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and kept.

    ``class_id`` is the smallest doc_id of its group of exact and near-copies;
    ``kept`` marks that document.  ``n_links`` counts the confirmed links of
    the document's text, copies of it excluded.  ``docs`` needs doc_id and
    text; other columns are ignored.  Rows repeating a doc_id come out once per
    row, in the class of their smallest text.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInPandas(_sketched, "doc_id bigint, digest binary, sketches array<bigint>"))
    copies = sketches.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    member = sketches.join(copies, "digest").select("doc_id", "copy_of", "sketches")
    distinct = member.where("doc_id = copy_of AND sketches IS NOT NULL").select("doc_id", "sketches")
    links, groups = near_copy_links(texts, stored(distinct.dropDuplicates(["doc_id"])))
    root = components(groups.union(member.where("doc_id != copy_of").select("doc_id", "copy_of")).toDF("a", "b"))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    known = root.join(ends, "id", "full").withColumnRenamed("id", "doc_id")
    out = texts.select("doc_id").join(known, "doc_id", "left")
    class_id = F.coalesce("component", "doc_id")
    return out.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      (class_id == F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the near-copies of another kept row, all columns unchanged."""
    gone = near_copy_classes(docs).where("NOT kept").select("doc_id")
    return docs.join(stored(gone), "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-copies of every row of ``documents``."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
