"""Likely partners for keys that match nothing, to repair typing errors.

A key is compared with its candidates without case and outer spaces.  Two texts
are at most one edit apart (a character inserted, deleted or replaced) only if
they are equal, one is the other without a character, or both are equal without
one character each.  All these forms are hashed, so that keys meet their few
possible partners in an ordinary join; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.operators.joins import anti_join


def _forms(text: Column) -> Column:
    """Hashes of ``text`` and of each form of it without one character."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.xxhash64(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def match_orphan_keys(keys: DataFrame, candidates: DataFrame, key: str, candidate: str) -> DataFrame:
    """Every key without an equal candidate: orphan_key, occurrences, edits and suggested_key.

    ``edits`` is 0 or 1, or NULL with the suggestion if no candidate is that
    near.  If several candidates are equally near, there is no suggestion: a
    guess would join the wrong records.  NULL keys are left out.
    """
    folded = lambda c: F.lower(F.trim(c))
    counted = keys.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("orphan_key")).agg(F.count("*").alias("occurrences"))
    orphans = anti_join(counted, candidates, "orphan_key", candidate)
    known = candidates.select(F.col(candidate).alias("suggested_key")).dropna().distinct()
    left = orphans.select("orphan_key", F.explode(_forms(folded("orphan_key"))).alias("form"))
    right = known.select("suggested_key", F.explode(_forms(folded("suggested_key"))).alias("form"))
    edits = F.levenshtein(folded("orphan_key"), folded("suggested_key"), 1)
    near = left.join(right, "form").select("orphan_key", "suggested_key", edits.alias("edits")).where("edits >= 0")
    # The nearest candidates are those from the lowest to the highest key at the fewest edits.
    at = near.groupBy("orphan_key", "edits").agg(F.min("suggested_key").alias("low"), F.max("suggested_key").alias("high"))
    best = at.groupBy("orphan_key").agg(F.min(F.struct("edits", "low", "high")).alias("best"))
    return orphans.join(best, "orphan_key", "left").select(
        "orphan_key", "occurrences", F.col("best.edits").cast("int").alias("edits"),
        F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("suggested_key"))
