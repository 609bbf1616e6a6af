"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each rule is one number per document (a percentage from 0 to 100) that is high
for poor text.  Where to cut is learned from labelled documents, separately
for each stratum (language).  A cutoff may be used only if an exact binomial
test on the good labelled documents shows, at the chosen confidence, that it
rejects less than ``risk`` of good text.  Cutoffs are tested from the loosest
down and the first failure stops the search, so one stratum and rule needs no
further correction; the confidence is divided over all strata and rules
(Bonferroni).  Among the cutoffs that pass, the loosest one that rejects the
most poor labelled documents is used, and none if no poor document is hit.

A stratum with too few labels to prove anything takes the cutoffs proven on the
labels of all strata together; their bound holds for the labelled documents as a
whole, not for that stratum alone.  With the usual five rules and languages,
about 650 good labels prove a cutoff.  Everything runs as DataFrame operations.

NULL texts count as empty and fail the base checks.  A NULL language is a
stratum of its own.  A repeated label counts once, as poor if any copy says
so; NULL labels are ignored.  Without labels only the base checks apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.columns import WHITESPACE, bind, fresh_name, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RISK = 0.01
CONFIDENCE = 0.95
RULES = ("symbols", "punctuation", "capitals", "repeated_words", "repeated_lines")


def _kept_length(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, "")).cast("long")


def _repeated_words(w: Column) -> Column:
    """Words lying in a window of ``WINDOW`` words that occurs twice or more in the array ``w``."""
    starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW)]))

    def covered(sorted_windows: Column) -> Column:
        n = F.size(sorted_windows)
        same = lambda k, x: sorted_windows[k]["h"] == x["h"]
        twice = F.filter(sorted_windows, lambda x, k: ((k > 0) & same(F.greatest(k - 1, F.lit(0)), x))
                         | ((k < n - 1) & same(F.least(k + 1, n - 1), x)))
        return bind(F.array_sort(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.sequence(F.lit(1), F.size(at) - 1), F.lit(WINDOW).cast("long"),
            lambda total, k: total + F.least(F.lit(WINDOW), at[k] - at[k - 1])))

    def count(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")) \
            .otherwise(bind(F.array_sort(pairs), covered))

    return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(bind(hashes, count))


def measures(text: Column) -> Column:
    """A struct of the counts that the checks and rules use, for one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(WHITESPACE))) > 0)
    both = bind(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                _repeated_words(w).alias("n_repeat_words")))
    per_line = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return bind(both, lambda b: bind(per_line, lambda x: F.struct(
        b["n_words"].alias("n_words"), _kept_length(text, r"[ \t-\r]+").alias("word_chars"),
        _kept_length(text, r"[^#*$%&|<>]+").alias("n_symbols"), x["n_dup_lines"].alias("n_dup_lines"),
        b["n_repeat_words"].alias("n_repeat_words"), x["n_lines"].alias("n_lines"),
        _kept_length(text, r"[^!?#*$%&|<>=_~^@+{}\[\]\\/]+").alias("n_marks"),
        _kept_length(text, r"\P{Lu}+").alias("n_capitals"))))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def scores(m: Column) -> dict[str, Column]:
    """Each rule's percentage, rounded up to a whole number from 0 to 100."""
    percent = lambda part, whole: F.when(m[whole] > 0, F.least(
        F.lit(100), F.ceil(100 * m[part] / m[whole]))).otherwise(0).cast("int")
    return {"symbols": percent("n_symbols", "word_chars"), "punctuation": percent("n_marks", "word_chars"),
            "capitals": percent("n_capitals", "word_chars"),
            "repeated_words": percent("n_repeat_words", "n_words"),
            "repeated_lines": percent("n_dup_lines", "n_lines")}


def allowed_rejections(good: Column, risk: float, alpha: Column) -> Column:
    """The most rejected good documents, of ``good``, that still prove a rate below ``risk``.

    The largest k with P(Binomial(good, risk) <= k) <= alpha, which is where the
    exact (Clopper-Pearson) upper bound of k/good falls below ``risk``; -1 if
    even k = 0 proves nothing.  The probabilities are summed in logarithms.
    """
    n = good.cast("double")
    odds = F.log(F.lit(risk / (1 - risk)))
    start = F.struct((n * F.log(F.lit(1 - risk))).alias("log_p"), F.lit(0.0).alias("below"),
                     F.lit(-1).cast("long").alias("k"))

    def step(s: Column, i: Column) -> Column:
        total = s["below"] + F.exp(s["log_p"])
        return F.struct((s["log_p"] + F.log(F.greatest((n - i) / (i + 1), F.lit(1e-300))) + odds).alias("log_p"),
                        total.alias("below"), F.when(total <= alpha, i).otherwise(s["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda s: s["k"])


def learn_cutoffs(scored: DataFrame, labels: DataFrame, risk: float = RISK,
                  confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum of ``scored`` with a map from rule to cutoff; a score at or above it rejects.

    ``scored`` has doc_id, stratum, base_failed and one column per rule;
    ``labels`` has doc_id and quality (1 good, 0 poor).  Every labelled
    document that passes the base checks is used.
    """
    truth = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held_out = scored.where(~F.col("base_failed")).join(truth, "doc_id").select(
        "stratum", "quality", F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))]))
        .alias("rule", "cutoff"))
    good, poor = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    counts = held_out.groupBy("stratum", "rule", "cutoff").agg(good.alias("good"), poor.alias("poor"))
    # At most 101 rows for each stratum and rule from here on, and as many for all strata pooled.
    counts = counts.withColumn("pooled", F.explode(F.array(F.lit(False), F.lit(True)))).groupBy(
        "pooled", F.when(~F.col("pooled"), F.col("stratum")).alias("stratum"), "rule", "cutoff").agg(
        F.sum("good").alias("good"), F.sum("poor").alias("poor"))
    per_rule = counts.groupBy("pooled", "stratum", "rule").agg(
        F.sum("good").alias("all_good"),
        F.sort_array(F.collect_list(F.struct("cutoff", "good", "poor")), asc=False).alias("steps"))
    tests = per_rule.groupBy().agg(F.count("*").alias("tests"))
    tested = per_rule.crossJoin(F.broadcast(tests)).withColumn(  # a single row
        "allowed", allowed_rejections(F.col("all_good"), risk, (1 - confidence) / F.col("tests")))
    start = F.struct(F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("poor"),
                     F.lit(0).cast("long").alias("hit"), F.lit(None).cast("int").alias("cutoff"))

    def stricter(s: Column, x: Column) -> Column:
        g, p = s["good"] + x["good"], s["poor"] + x["poor"]
        better = (g <= F.col("allowed")) & (x["cutoff"] > 0) & (p > s["hit"])
        return F.struct(g.alias("good"), p.alias("poor"), F.when(better, p).otherwise(s["hit"]).alias("hit"),
                        F.when(better, x["cutoff"]).otherwise(s["cutoff"]).alias("cutoff"))

    found = tested.withColumn("cutoff", F.aggregate("steps", start, stricter, lambda s: s["cutoff"]))
    by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    own = found.where("NOT pooled AND allowed >= 0").groupBy(F.col("stratum").alias("of")).agg(by_rule.alias("own"))
    pooled = found.where("pooled").groupBy().agg(by_rule.alias("pooled"))
    strata = scored.select("stratum").distinct().crossJoin(F.broadcast(pooled))  # a single row
    chosen = F.when(F.col("own").isNull(), F.col("pooled")).otherwise(F.map_zip_with(
        "own", "pooled", lambda rule, mine, all_: F.when(F.map_contains_key("own", rule), mine).otherwise(all_)))
    return strata.join(F.broadcast(own), F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "stratum", F.map_filter(chosen, lambda rule, cutoff: cutoff.isNotNull()).alias("cutoffs"))


def _scored(docs: DataFrame) -> DataFrame:
    m = fresh_name(docs, "measures")
    return docs.select("doc_id", F.col("lang").alias("stratum"), measures(F.col("text")).alias(m)).select(
        "doc_id", "stratum", f"{m}.*", base_failed(F.col(m)).alias("base_failed"),
        *[c.alias(r) for r, c in scores(F.col(m)).items()])


def _cutoff_rows(cutoffs: DataFrame) -> DataFrame:
    """Cutoffs ready to join: a few numbers per language, so always small."""
    return F.broadcast(cutoffs.withColumnRenamed("stratum", "cut_stratum"))


def _rejecting(score: dict[str, Column], cutoffs: Column) -> Column:
    """The names of the rules that reject a document."""
    hits = [F.when(score[r] >= cutoffs[r], F.lit(r)) for r in RULES]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """Per document its counts, ``base_failed``, ``rejected_by`` (rules) and ``kept``.

    ``docs`` needs doc_id, text and lang; other columns are ignored.  The
    texts are read once: the counts are stored in the checkpoint folder.
    """
    scored = _scored(docs).checkpoint()
    cut = _cutoff_rows(learn_cutoffs(scored, labels, risk, confidence))
    found = scored.join(cut, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    rejected = _rejecting({r: F.col(r) for r in RULES}, F.col("cutoffs"))
    return found.withColumn("rejected_by", rejected).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def keep_good(docs: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """The rows of ``docs`` that the checks and rules keep, with all their columns.

    The texts are measured twice, once to learn the cutoffs and once to
    filter, which is cheaper than moving every text through a join.
    """
    cut = _cutoff_rows(learn_cutoffs(_scored(docs).checkpoint(), labels, risk, confidence))
    c, s = (fresh_name(docs, x) for x in ("cutoffs", "stratum"))
    cut = cut.select(F.col("cut_stratum").alias(s), F.col("cutoffs").alias(c))
    good = bind(measures(F.col("text")), lambda m: ~base_failed(m) & (F.size(_rejecting(scores(m), F.col(c))) == 0))
    return docs.join(cut, F.col("lang").eqNullSafe(F.col(s)), "left").where(good).select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every row of ``documents``, learned from ``labels``."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
