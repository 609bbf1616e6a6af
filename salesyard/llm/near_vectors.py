"""Near-copies among embeddings, found by walking a pruned neighbour graph.

Vectors are compared by cosine and only within their label.  Equal vectors are
merged first and counted, so a very common vector costs no more than any other.

Each label is cut into overlapping shards: sampled vectors serve as centres, and
every vector belongs to its ``overlap`` nearest ones.  Each shard builds a flat
graph in which a vector keeps a neighbour only if no kept one is clearly nearer
to it (robust pruning).  The neighbour lists of a vector from all its shards are
united.  Every vector then searches its nearest shard: greedily from the medoid
towards itself, and from there to everything connected within an enlarged
range.  Hits are verified in double precision.

An audit compares a sample of vectors with all others of their label.  If too
many links are missing, the graph is built again with twice the overlap; at the
latest when every shard holds its whole label the result is complete.

Vectors that are NULL, zero, without label, or hold NULL or non-finite
components link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.components import components
from salesyard.llm.stored import stored

SIMILARITY = 0.98
RECALL = 0.99
SHARD_ROWS = 500
CENTRES = 8192
OVERLAP = 4
DEGREE = 24
NEAREST = 64
ALPHA = 1.2
BEAM = 24
SLACK = 0.08
AUDITED = 256


def unit(vectors) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """For each row of ``x`` at most ``DEGREE`` neighbours that lie in different directions."""
    out = []
    for at in range(0, len(x), 512):
        near = x[at:at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        most = min(NEAREST, len(x) - 1)
        best = np.argpartition(-near, most - 1, axis=1)[:, :most] if most else np.zeros((len(near), 0), dtype=int)
        for row, found in zip(near, best, strict=True):
            found = found[np.argsort(-row[found])]
            between = 1 - x[found] @ x[found].T
            own, open_, kept = 1 - row[found], np.ones(len(found), dtype=bool), []
            while open_.any() and len(kept) < DEGREE:
                first = int(open_.argmax())
                kept.append(found[first])
                open_ &= ALPHA * between[first] > own
                open_[first] = False
            out.append(np.asarray(kept, dtype=int))
    return out


def range_search(x: np.ndarray, graph: list[np.ndarray], start: int, query: int, similarity: float) -> np.ndarray:
    """The rows found within ``similarity`` of row ``query``, walking from ``start``."""
    seen = {start}
    first = float(x[start] @ x[query])
    queue, best, hits = [(-first, start)], [first], []
    while queue:
        near, at = heappop(queue)
        # The beam leads to the query; then all that lies in the enlarged range is followed.
        if -near < similarity - SLACK and len(best) >= BEAM and -near < best[0]:
            break
        if -near >= similarity and at != query:
            hits.append(at)
        new = [n for n in graph[at].tolist() if n not in seen]
        if new:
            seen.update(new)
            for n, s in zip(new, (x[new] @ x[query]).tolist(), strict=True):
                heappush(queue, (-s, n))
                heappush(best, s)
                if len(best) > BEAM:
                    heappop(best)
    return np.asarray(hits, dtype=int)


def _nearest_shards(centres: dict[int, np.ndarray], overlap: int) -> Callable:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for label, rows in b.groupby("label"):
                at = centres.get(label)
                if at is None or len(at) <= overlap:
                    yield rows.assign(shard=0, rank=0)
                    continue
                order = np.argpartition(-(unit(rows["embedding"]) @ at.T), overlap - 1, axis=1)[:, :overlap]
                near = np.take_along_axis(-(unit(rows["embedding"]) @ at.T), order, axis=1)
                order = np.take_along_axis(order, near.argsort(axis=1), axis=1)
                for rank in range(overlap):
                    yield rows.assign(shard=order[:, rank], rank=rank)

    return deal


def _built(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    near = pruned_neighbours(unit(rows["embedding"]))
    one, two = np.repeat(np.arange(len(ids)), [len(n) for n in near]), np.concatenate(near)
    # Each edge is usable both ways, so a vector that nobody chose can still be reached.
    both = pd.DataFrame({"vec_id": ids[np.r_[one, two]], "near": ids[np.r_[two, one]]})
    return both.groupby("vec_id", as_index=False)["near"].agg(list).merge(rows[["vec_id"]], how="right").assign(
        near=lambda x: [n if isinstance(n, list) else [] for n in x["near"]])


def _searched(similarity: float) -> Callable:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, x = rows["vec_id"].to_numpy(), unit(rows["embedding"])
        graph = []
        for near in rows["near"]:
            near = np.sort(np.asarray(near, dtype=np.int64))
            at = np.searchsorted(ids, near).clip(max=len(ids) - 1)
            graph.append(at[ids[at] == near])
        medoid, pairs = int((x @ x.mean(axis=0)).argmax()), []
        for q in np.flatnonzero(rows["rank"].to_numpy() == 0).tolist():
            pairs += [(ids[q], ids[n]) for n in range_search(x, graph, medoid, q, similarity).tolist()]
        found = np.asarray(pairs, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": found.max(axis=1), "b": found.min(axis=1)})

    return search


def _audited(distinct: DataFrame, similarity: float) -> DataFrame:
    """All links of a sample of ``AUDITED`` vectors, by comparison with every vector of their label."""
    sample = distinct.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(AUDITED).toPandas()
    groups = {k: (g["vec_id"].to_numpy(), unit(g["embedding"])) for k, g in sample.groupby("label")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for label, rows in b[b["label"].isin(groups)].groupby("label"):
                ids, x = groups[label]
                i, j = np.nonzero(unit(rows["embedding"]) @ x.T >= similarity)
                one, two = rows["vec_id"].to_numpy()[i], ids[j]
                yield pd.DataFrame({"a": np.maximum(one, two), "b": np.minimum(one, two)})[one != two]

    return distinct.mapInPandas(compare, "a bigint, b bigint").distinct()


def near_vector_links(distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of vectors within ``similarity``; ``distinct`` has vec_id, label and embedding."""
    rows = distinct.count()
    fraction = min(1.0, min(rows / SHARD_ROWS, CENTRES) / max(rows, 1))
    picked = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < fraction * 1_000_000)
    centres = {k: unit(g["embedding"]) for k, g in picked.select("label", "embedding").toPandas().groupby("label")}
    truth, overlap = stored(_audited(distinct, similarity)), OVERLAP
    expected = truth.count()
    while True:
        shards = stored(distinct.mapInPandas(_nearest_shards(centres, overlap),
                                             "vec_id bigint, label int, embedding array<float>, shard int, rank int"))
        near = shards.groupBy("label", "shard").applyInPandas(_built, "vec_id bigint, near array<bigint>")
        graph = near.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        links = stored(shards.join(graph, "vec_id").groupBy("label", "shard")
                       .applyInPandas(_searched(similarity), "a bigint, b bigint").distinct())
        if truth.join(links, ["a", "b"]).count() >= RECALL * expected or overlap >= max(map(len, centres.values()), default=0):
            return links
        overlap *= 2


def near_vector_classes(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)
    all_ = vectors.select("vec_id", F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    groups = stored(all_.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    links = near_vector_links(groups.select(F.col("first").alias("vec_id"), "label", "embedding"), similarity)
    root = components(links)
    both = links.union(links.select("b", "a")).toDF("first", "other")
    size = groups.select(F.col("first").alias("other"), "copies")
    linked = both.join(size, "other").groupBy("first").agg(F.sum("copies").alias("linked"))
    known = (groups.join(linked, "first", "left").join(root.withColumnRenamed("id", "first"), "first", "left")
             .select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    none = all_.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                                                F.col("vec_id").alias("component_id"))
    out = all_.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(none)
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-copies of every row of ``embeddings``."""
    return near_vector_classes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
