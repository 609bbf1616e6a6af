"""Mixing of sources to target weights, in an order that keeps them at every point.

The mixed stream is a sequence of slots, each holding one block of documents of
one source.  Within a cycle of slots every source owns a whole number of them.
For given weights the cycle is as long as it takes to make these numbers exact
(0.0015 of 20,000 slots, a third of 6); weights that would need more than
MAX_SLOTS are rounded to that many parts.  Without given weights the rounded
shares are the weights.  The j-th block of a source with
share s of n slots is released at slot floor(j*n/s) and due by slot
ceil((j+1)*n/s); each slot goes to the released block that is due first.  Such
a schedule always meets its deadlines, so at no point of the stream is any
source a full block away from its exact weight.

Sources that weigh less than a slot or so of a cycle are rare.  They have no slots;
their documents are spread evenly over the stream, one at a time, as often as
their weight asks for but at least once.

No document is left out, unless the caller sets a shorter length.  The frequent source with the most documents for its weight is
used up once, and that sets the length of the stream; the others start again
from their first document as often as their weight asks for.  ``epoch`` numbers
these repeats.

All steps are DataFrame operations.  Documents are numbered within small hashed
buckets, so that no source, however large, passes through one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesyard.llm.columns import bind, fresh_name
from salesyard.llm.stored import stored

BLOCK = 64
SLOTS = 1000
MAX_SLOTS = 20_000
BUCKET_ROWS = 10_000
# Without given weights a source weighs its number of documents to this power: small ones gain a little.
EVENNESS = 0.85


def _earliest_deadline_first(shares: Column, slots: Column) -> Column:
    """The index of the source that each slot of a cycle goes to."""
    def slot(state: Column, t: Column) -> Column:
        def due(share: Column, i: Column) -> Column:
            j = state["given"][i]
            released = (j < share) & (F.floor(j * slots / share) <= t)
            return F.when(released, F.struct(F.ceil((j + 1) * slots / share).alias("due"), i.alias("i")))

        first = F.array_min(F.filter(F.transform(shares, due), lambda x: x.isNotNull()))["i"]
        return bind(first, lambda i: F.struct(
            F.transform(state["given"], lambda g, k: F.when(k == i, g + 1).otherwise(g)).alias("given"),
            F.concat(state["order"], F.array(i)).alias("order")))

    zero = F.struct(F.transform(shares, lambda s: F.lit(0).cast("long")).alias("given"),
                    F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1), zero, slot, lambda s: s["order"])


def exact_slots(weights: list[float], limit: int = MAX_SLOTS) -> int:
    """The length of a cycle in which every weight owns a whole number of slots, at least two; at most ``limit``."""
    parts = [Fraction(w).limit_denominator(limit) for w in weights if w > 0]
    # Weights such as 1/3 add up to one only nearly; a whole sum is meant then.
    total = Fraction(sum(weights)).limit_denominator(limit)
    return min(limit, 2 * math.lcm(*((p / total).denominator for p in parts)))


def schedule(sources: DataFrame, block: int = BLOCK, slots: int = SLOTS, length: int | None = None,
             rare_below: float | None = None) -> DataFrame:
    """The place of each source in the stream; ``sources`` has key, n (documents) and weight, one row per source.

    Returns key, n, share (slots of each cycle), ``at`` (which ones), ``slots``
    (length of a cycle), ``placed`` (documents of the source in the whole
    stream, repeats included) and ``frequent`` (those of all sources with
    slots).  Rare sources have the share 0.  Weights need not add up to one.
    ``length`` is the least number of documents of sources with slots.  Sources
    that weigh less than ``rare_below`` are rare, by default 1.5 slots.
    """
    everything, upto = Window.partitionBy(), Window.orderBy("key")  # one row per source
    size = (slots * F.ceil(F.greatest(F.lit(1), 4 * F.count("*").over(everything) / slots))).cast("long")
    rows = sources.withColumn("slots", size)
    rows = rows.withColumn("w", F.col("weight") / F.sum("weight").over(everything))
    is_rare = F.col("w") < (1.5 / F.col("slots") if rare_below is None else F.lit(rare_below))
    rare, rows = rows.where(is_rare), rows.where(~is_rare)
    rows = rows.withColumn("all_w", F.sum("w").over(everything)).withColumn("w", F.col("w") / F.col("all_w"))
    rows = rows.withColumn("end", F.round(F.sum("w").over(upto) * F.col("slots")).cast("long"))
    rows = rows.withColumn("share", F.col("end") - F.coalesce(F.lag("end").over(upto), F.lit(0)))
    one = rows.groupBy("slots", "all_w").agg(F.sort_array(F.collect_list(F.struct("key", "n", "share"))).alias("all"))
    one = one.withColumn("order", _earliest_deadline_first(F.col("all.share"), F.col("slots")))
    each = one.select("slots", "all_w", "order", F.posexplode("all").alias("i", "s")).select(
        "slots", "all_w", "s.*", F.filter(F.transform("order", lambda x, t: F.when(x == F.col("i"), t)),
                                 lambda t: t.isNotNull()).alias("at"))
    last = F.ceil(F.col("n") / block) - 1
    in_full = F.max(_slot(last, F.element_at("at", (last % F.col("share") + 1).cast("int")), "share", "slots") + 1).over(everything)
    each = each.withColumn("end", in_full if length is None else F.lit(-(-length // block)).cast("long"))
    rest = F.col("end") % F.col("slots")
    blocks = F.floor(F.col("end") / F.col("slots")) * F.col("share") + F.size(F.filter("at", lambda t: t < rest))
    each = stored(each.withColumn("placed", blocks * block).withColumn("frequent", F.col("end") * block))
    total = each.groupBy().agg(F.max("frequent").alias("frequent"), F.max("all_w").alias("all_w"))  # a single row
    rare = rare.crossJoin(F.broadcast(total)).withColumn("placed", F.greatest(
        "n", F.round(F.col("w") / F.col("all_w") * F.col("frequent")).cast("long")))
    names = ["key", "n", "share", "at", "slots", "placed", "frequent"]
    rare = rare.withColumn("share", F.lit(0).cast("long")).withColumn("at", F.array().cast("array<int>"))
    return each.select(names).unionByName(rare.select(names))


def _slot(k: Column, at: Column, share: str, slots: str) -> Column:
    """The slot of a source's k-th block, which is at ``at`` within its cycle."""
    return F.floor(k / F.col(share)) * F.col(slots) + at


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = BLOCK,
                slots: int = SLOTS, length: int | None = None) -> DataFrame:
    """``docs`` in mixed order: all columns, ``position`` in the stream (from 0) and ``epoch``.

    ``docs`` needs doc_id and source.  ``weights`` maps sources to target
    weights; documents of sources that it leaves out come once.  ``slots`` is the length of a
    cycle without given weights; what weighs less than 1.5 of as many parts is rare.  ``length`` sets the number of documents in the stream, which
    then repeats or leaves out documents of every source as needed.

    A NULL source is a source of its own.  Repeated rows count as documents of
    their own.  A column named position or epoch in ``docs`` is replaced.
    """
    docs, rare_below = docs.drop("position", "epoch"), None
    key, bucket, row, plan, turn = (fresh_name(docs, x) for x in ("source", "bucket", "row", "plan", "turn"))
    of = lambda source: F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    keyed = docs.withColumn(key, of(F.col("source"))).withColumn(
        bucket, F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    counts = stored(keyed.groupBy(F.col(key).alias("key"), F.col(bucket).alias("bucket")).agg(F.count("*").alias("rows")))
    sources = counts.groupBy("key").agg(F.sum("rows").alias("n"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("n", F.lit(EVENNESS)))
    else:
        table = F.create_map(*[x for s, w in weights.items() for x in (F.lit("" if s is None else f"={s}"), F.lit(float(w)))])
        known = sources.withColumn("weight", F.try_element_at(table, F.col("key")))
        present = [x["weight"] for x in known.where("weight > 0").select("weight").collect()]  # no more than were given
        rare_below = 1.5 / max(slots, 4 * len(present))
        slots = exact_slots([w for w in present if w >= rare_below * sum(present)] or [1.0])
        sources = known.withColumn("weight", F.coalesce("weight", F.lit(0.0)) + 1e-12)
    before = F.sum("rows").over(Window.partitionBy("key").orderBy("bucket")) - F.col("rows")
    placed_rare = F.when(F.col("share") == 0, F.col("placed")).otherwise(0)
    planned = stored(schedule(sources, block, slots, length, rare_below).withColumn(  # one row per source
        "earlier", F.sum(placed_rare).over(Window.orderBy("key")) - placed_rare).withColumn(
        "rare", F.sum(placed_rare).over(Window.partitionBy())))
    places = stored(counts.withColumn("before", before).join(planned, "key").select(
        F.col("key").alias(key), F.col("bucket").alias(bucket),
        F.struct("before", "n", "share", "slots", "placed", "frequent", "earlier", "rare").alias(plan)))
    order = Window.partitionBy(key, bucket).orderBy(F.xxhash64("doc_id"), "doc_id")
    numbered = keyed.withColumn(row, F.row_number().over(order)).join(places, [key, bucket])
    p = lambda f: f"{plan}.{f}"
    first = F.col(p("before")) + F.col(row) - 1
    repeats = F.floor((F.col(p("placed")) - 1 - first) / F.col(p("n")))
    out = numbered.where(repeats >= 0).select(*docs.columns, key, plan, first.alias(row), F.explode(F.sequence(F.lit(0).cast("long"), repeats)).alias("epoch"))
    at = F.col(row) + F.col("epoch") * F.col(p("n"))
    # One row for each slot of a cycle: their number does not depend on the documents.
    cycle = planned.select(F.col("key").alias(key), F.posexplode("at").alias(turn, "at"))
    cycle = cycle.select(key, turn, F.col("at").alias(f"{turn}_at"))
    out = out.withColumn(turn, F.when(F.col(p("share")) > 0, F.floor(at / block) % F.col(p("share"))).otherwise(-1).cast("int"))
    out = out.join(F.broadcast(cycle), [key, turn], "left")
    slot = F.when(F.col(p("share")) > 0, _slot(F.floor(at / block), F.col(f"{turn}_at"), p("share"), p("slots")))
    rare = planned.agg(F.max("rare")).first()[0] or 0
    among_frequent = _after_rare((slot * block + at % block).cast("long"), F.col(p("frequent")), rare)
    among_rare = _place_of_rare(F.col(p("earlier")) + at, F.col(p("frequent")), rare)
    position = F.when(F.col(p("share")) == 0, among_rare).otherwise(among_frequent)
    out = out.select(*docs.columns, position.cast("long").alias("position"), "epoch")
    return out if length is None else out.where(F.col("position") < length)


def _place_of_rare(k: Column, frequent: Column, rare: int) -> Column:
    """The position of the k-th document of rare sources; neighbours in k end up far apart."""
    step = max(1, round(rare * 0.618))
    while math.gcd(step, rare) > 1:
        step += 1
    turn = k * step % max(1, rare)
    return _whole((2 * turn + 1) * (frequent + rare), 2 * max(1, rare))


def _after_rare(m: Column, frequent: Column, rare: int) -> Column:
    """The position of the m-th document of frequent sources, which is m and the rare ones before it."""
    before = _whole(2 * rare * (m + 1) - (frequent + rare) + 2 * frequent - 1, 2 * frequent)
    return m + F.least(F.greatest(before, F.lit(0)), F.lit(rare))


def _whole(a: Column, b: Column | int) -> Column:
    """a / b without the remainder, exact for large whole numbers."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed order of every row of ``documents``: position, epoch, doc_id and source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("position", "epoch", "doc_id", "source")
