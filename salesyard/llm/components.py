"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.stored import gathered, stored_with


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every linked id: columns ``id`` and ``component``.

    ``links`` has the columns a and b; direction, repeats and self-links do not
    matter.  Alternating star contractions: every node hands its larger
    neighbours to its smallest one, then its smaller ones, until nothing
    changes.  Each round is a grouped minimum and a join, and is written to the
    shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, seen = stored_with(edges)
    before = None
    while True:
        edges = gathered(edges, seen["rows"])
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, seen = stored_with(moved.unionByName(root.select("u", F.col("m").alias("v"))),
                                 digest=F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
        if seen == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = seen
