"""Hard negatives for contrastive training: vectors of another label that come close to an anchor's positives.

Scores are inner products of vectors whose components are scaled and rounded
down to whole numbers, so they are exact.  An anchor's positives are its best
other vectors of the same label.  A negative suits a positive if its score lies
between two shares of the positive's score; the best ones are returned.

Anchors are compared with all vectors, in blocks: vectors are dealt to blocks by
a hash of their id, anchors to shards of neighbours, and every shard meets every
block in a group of its own.  Within a group the anchors form a spanning tree of
short edges.  Only the tree's root is scored against the whole block.  For a
candidate x, the score at an anchor differs from that at its parent anchor by at
most the length of the edge times the norm of x.  Where these bounds miss the
window of scores that is asked for, x is skipped; all others are rescored, which
tightens the bounds for the anchors below.  Nothing is lost that way.

The first pass looks for positives, the second for negatives within the windows
that follow from them.

Rows without vec_id or label, and vectors that are NULL or hold NULL or
non-finite components, take no part; nor do vectors too long for 64-bit scores.
Of rows that repeat a vec_id, the one with the smallest label and vector counts.
A vector shorter than others is taken to go on with zeros.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesyard.llm.stored import stored, stored_with
from salesyard.operators.keys import add_surrogate_key

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # percent of the positive's score
SHARD_ANCHORS = 512
BLOCK_VECTORS = 8192
_PLANES = 16


def scaled(embedding: Column, scale: int = SCALE) -> Column:
    """The components times ``scale`` as whole numbers, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the scaled vector ``x`` of every row that can take part, one per vec_id."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf)
    rows = vectors.select("vec_id", "label", "embedding").dropna().where(~F.exists("embedding", bad))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    x = one.select("vec_id", "v.label", scaled(F.col("v.embedding"), scale).alias("x"))
    return x.where(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v) < 2.0**62)


def _matrix(rows, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (anchor, parent, edge length), parents first; the root is its own parent."""
    square = (anchors**2).sum(axis=1)
    near, parent = np.full(len(anchors), np.inf), np.zeros(len(anchors), dtype=int)
    open_, tree = np.ones(len(anchors), dtype=bool), []
    for _ in range(len(anchors)):
        at = int(np.where(open_, near, np.inf).argmin()) if tree else 0
        open_[at] = False
        tree.append((at, int(parent[at]), float(np.linalg.norm(anchors[at] - anchors[parent[at]]))))
        apart = np.sqrt(np.maximum(square + square[at] - 2 * (anchors @ anchors[at]), 0))
        closer = apart < near
        near[closer], parent[closer] = apart[closer], at
    return tree


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The positions of the ``count`` highest scores, ties by smaller id."""
    some = np.arange(len(scores))
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return some[np.lexsort((ids[some], -scores[some]))[:count]]


def _floor(low: np.ndarray, count: int) -> float:
    """A score that at least ``count`` candidates reach, by their lower bounds."""
    return np.partition(low, -count)[-count] if len(low) >= count else -np.inf


def rescored(anchors: np.ndarray, vectors: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor the vectors that can be ``wanted`` and their scores, as (anchor, positions, scores).

    ``wanted(anchor, low, high)`` selects vectors by the bounds of their scores.
    """
    norms, longest = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1).max()
    slack = 1 + 1e-12 * longest * norms  # for rounding; scores are whole numbers
    whole = np.int64 if longest * norms.max() >= 2.0**53 else np.float64
    exact_anchors, exact_vectors = anchors.astype(whole), vectors.astype(whole)
    tree, bounds = spanning_tree(anchors), {}
    children = np.bincount([parent for _, parent, _ in tree], minlength=len(anchors))
    for at, parent, edge in tree:
        if at == parent:
            low = (exact_vectors @ exact_anchors[at]).astype(np.float64) - slack
            high = low + 2 * slack
            children[at] -= 1
        else:
            reach = edge * norms + slack
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        some = np.flatnonzero(wanted(at, low, high))
        scores = (exact_vectors[some] @ exact_anchors[at]).astype(np.int64)
        low[some], high[some] = scores - slack[some], scores + slack[some]
        if children[at]:
            bounds[at] = low, high
        yield at, some, scores


def _matrices(anchors: pd.DataFrame, block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    width = max(map(len, [*anchors["x"], *block["x"]]))
    return _matrix(anchors["x"], width), _matrix(block["x"], width)


def _positives(count: int) -> Callable:
    """Finds each anchor's best other vectors of the same label within one block."""
    def search(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(block):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            own, kind = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == kind[at]) & (ids != own[at])
                return same & (high >= _floor(low[same], count))

            for at, some, scores in rescored(*_matrices(anchors, block), wanted):
                top = best(scores, ids[some], count)
                found.append(pd.DataFrame({"anchor_id": own[at], "vec_id": ids[some[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def _negatives(count: int, window: tuple[int, int]) -> Callable:
    """Finds the best vectors of other labels within the window of each positive, within one block."""
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(block):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            own, kind = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            # Whole-number limits of 100 * negative against window * positive.
            limits = [[(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100, p) for p in positives]
                      for positives in anchors["positives"]]

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                out, other = np.zeros(len(low), dtype=bool), labels != kind[at]
                for least, most, _ in limits[at]:
                    sure = other & (low >= least) & (high <= most)
                    out |= (high >= max(least, _floor(low[sure], count))) & (low <= most)
                return out & other

            for at, some, scores in rescored(*_matrices(anchors, block), wanted):
                for least, most, positive in limits[at]:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    top = inside[best(scores[inside], ids[some[inside]], count)]
                    found.append(pd.DataFrame({
                        "anchor_id": own[at], "positive_id": positive["vec_id"], "positive_score": positive["score"],
                        "negative_id": ids[some[top]], "negative_score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}, dtype="int64")

    return search


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds on which side of some fixed planes each vector lies, so that near vectors sort close together."""
    for b in batches:
        width = max(map(len, b["x"]), default=0)
        planes = np.random.default_rng(11).normal(size=(_PLANES, width))
        yield b.assign(code=((_matrix(b["x"], width) @ planes.T > 0) @ (1 << np.arange(_PLANES))).astype(np.int64))


def _compare(anchors: DataFrame, vectors: DataFrame, shards: int, blocks: int, search: Callable, schema: str) -> DataFrame:
    """``search`` over every shard of anchors with every block of vectors."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    left = anchors.select("*", each(blocks).alias("block")).groupBy("shard", "block")
    right = vectors.select("vec_id", "label", "x", block.alias("block"), each(shards).alias("shard")).groupBy("shard", "block")
    return left.cogroup(right).applyInPandas(search, schema)


def _first(found: DataFrame, per: list[str], score: str, tie: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc(score), tie))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """The hardest suitable negatives of every anchor and positive.

    ``vectors`` needs vec_id, label and embedding; ``is_anchor`` is a condition
    on vec_id.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score, ranked by score, ties by smaller id.
    """
    usable, seen = stored_with(usable_vectors(vectors))
    blocks = max(1, math.ceil(seen["rows"] / BLOCK_VECTORS))
    coded = usable.where(is_anchor).mapInPandas(_coded, "vec_id bigint, label int, x array<double>, code bigint")
    keyed = add_surrogate_key(coded, ["code", "vec_id"], "number")
    shards = max(1, math.ceil(keyed.rows / SHARD_ANCHORS))
    shard = F.floor((F.col("number") - 1) / SHARD_ANCHORS).cast("int").alias("shard")
    anchors = stored(keyed.df.select("vec_id", "label", "x", shard))
    near = _compare(anchors, usable, shards, blocks, _positives(positives), "anchor_id bigint, vec_id bigint, score bigint")
    targets = _first(near, ["anchor_id"], "score", "vec_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    pairs = _compare(anchors.join(stored(targets), "vec_id"), usable, shards, blocks, _negatives(negatives, window),
                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
