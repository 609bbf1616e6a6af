"""Removal of lines that many documents share, such as menus, notices and license headers.

Every text is split into lines, and each line is reduced to a key: outer
whitespace stripped, ASCII letters in lower case.  Documents are counted per
hashed key (two 64-bit hashes, so that no two keys of a corpus meet by chance).
Lines with a key of at least ``min_chars`` characters that at least
``min_documents`` documents hold are dropped everywhere, and what is left is put
together again by position.

A document counts once per key, so counting is an ordinary sum that is combined
before the shuffle.  A line that a third of all documents hold would still meet
in one task when its places are looked up.  Keys with more than a thousandth of
all places to drop are therefore broadcast: fewer than a thousand can exist.

NULL and empty texts are one empty line.  Each row is a document of its own, also
if it repeats a doc_id; a NULL doc_id is treated like any other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.columns import WHITESPACE, bind
from salesyard.llm.stored import stored_with

MIN_DOCUMENTS = 10
MIN_CHARS = 1
_HOT_SHARE = 1000


def lines_of(text: Column) -> Column:
    """The lines of a text; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed_keys(text: Column, min_chars: int) -> Column:
    """Of each line its position from 1 and both hashes of its key, for keys that are long enough."""
    def entry(line: Column, at: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(WHITESPACE)), ascii_uppercase, ascii_lowercase)
        return bind(key, lambda k: F.struct((at + 1).alias("at"), F.xxhash64(k).alias("h"),
                                            F.xxhash64(F.lit(1), k).alias("g"), F.length(k).alias("chars")))

    return F.filter(F.transform(lines_of(text), entry), lambda e: e["chars"] >= min_chars)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the stretches between them, joined up."""
    ends = F.concat(F.array(F.lit(0)), dropped, F.array(F.size(lines) + 1))
    return bind(ends, lambda e: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(e) - 1),
        lambda i: F.slice(lines, F.element_at(e, i) + 1, F.element_at(e, i + 1) - F.element_at(e, i) - 1))))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document doc_id, n_lines, n_dropped and the text that is left.

    ``docs`` needs doc_id and text; other columns are ignored.
    """
    # The text's hash tells rows apart that repeat a doc_id.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    keys = _hashed_keys(F.col("text"), min_chars)
    once = F.array_distinct(F.transform(keys, lambda e: F.struct(e["h"].alias("h"), e["g"].alias("g"))))
    common = texts.select(F.inline(once)).groupBy("h", "g").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    common, seen = stored_with(common, places=F.sum("n"))
    hot = F.col("n") * _HOT_SHARE > F.lit(seen["places"] or 0)
    places = texts.select("doc_id", "mark", F.inline(keys)).drop("chars")
    hottest = F.broadcast(common.where(hot).select("h", "g"))
    found = (places.join(hottest, ["h", "g"], "left_semi")
             .union(places.join(hottest, ["h", "g"], "left_anti").join(common.where(~hot), ["h", "g"], "left_semi")))
    dropped = found.groupBy(F.col("doc_id").alias("id"), F.col("mark").alias("of")).agg(
        F.sort_array(F.collect_set("at")).alias("dropped"))
    out = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of")), "left")
    left = bind(lines_of(F.col("text")), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("text")))
    return out.select("doc_id", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                      left.alias("left")).select("doc_id", "left.n_lines", "n_dropped", "left.text")


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What dropping common lines leaves of every row of ``documents``."""
    left = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
