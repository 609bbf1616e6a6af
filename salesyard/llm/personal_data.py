"""Personal data in texts: patterns, plus credentials learned without labelled examples.

Four kinds follow fixed patterns and are always reported: email addresses, IPv4
addresses, payment card numbers (Luhn check) and international phone numbers.

Credentials (passwords, tokens, access keys) follow no single pattern.  Every
run of letters and digits is a candidate, and labelers vote yes, no or nothing:
known key formats, a gazetteer of credential words before the run, the
punctuation around it, and its make-up.  Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is, without any
labels.  The resulting probabilities train the final classifier, a naive Bayes
model on the run's own features, which decides on every candidate.

Spans are code-point positions, end exclusive.  NULL texts count as empty.  A
candidate that overlaps a pattern match is left to the pattern.  Everything
runs as DataFrame operations; only vote and feature counts, whose number does
not depend on the data, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm.columns import bind, fresh_name
from salesyard.llm.stored import stored

# Possessive forms and the start conditions only spare the regex engine retries that cannot match.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

CREDENTIAL = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{8,}+"
CREDENTIAL_WORDS = "password|passwd|pwd|pass|token|secret|key|apikey|auth|login|credential|pin"
KEY_FORMATS = r"^(?:A[KS]IA[0-9A-Z]{16}|gh[pousr][0-9A-Za-z]{36}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
LEFT_CONTEXT = 24

BLOCK = 256
_MATCH = "array<struct<start:bigint,end:bigint,body:string,left:string>>"
_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _max(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0).cast("bigint"))


def _block_totals(values: str, total: Callable[[Column], Column]) -> Column:
    """The total of all values before each block of an array.

    Read it through ``bind``: within a function over an array, Spark may work it out again for every item.
    """
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                       lambda b: total(F.slice(values, F.lit(1), b * BLOCK)))


def _in_block(values: str, i: Column, total: Callable[[Column], Column]) -> Column:
    """The total of the values before the i-th (from 0) within its block."""
    return total(F.slice(values, i - i % BLOCK + 1, i % BLOCK))


def _with_matches(docs: DataFrame, texts: dict[str, Column], patterns: dict[str, str]) -> DataFrame:
    """Adds a column per pattern: its leftmost non-overlapping matches, with positions and the text before each.

    ``texts`` has the text to search for each column.  Positions are running
    totals over blocks of matches, so that no array grows match by match.
    """
    name = {(k, part): fresh_name(docs, f"{k}_{part}") for k in patterns for part in ("found", "gaps", "lengths", "starts")}
    of = lambda part, value: {name[k, part]: value(k) for k in patterns}

    def found(k: str) -> Column:
        def match(starts: Column, body: Column, i: Column) -> Column:
            gap, lengths = F.col(name[k, "gaps"])[i], name[k, "lengths"]
            before = starts[F.floor(i / BLOCK).cast("int")] + _in_block(lengths, i, _sum)
            return F.struct(before + F.length(gap), before + F.col(lengths)[i], body, F.right(gap, F.lit(LEFT_CONTEXT)))

        return F.coalesce(bind(F.col(name[k, "starts"]), lambda starts: F.transform(
            name[k, "found"], lambda body, i: match(starts, body, i))).cast(_MATCH), F.array().cast(_MATCH))

    out = docs.withColumns(of("found", lambda k: F.regexp_extract_all(texts[k], F.lit(patterns[k]), F.lit(0)))
                           | of("gaps", lambda k: F.split(texts[k], patterns[k], -1)))
    out = out.withColumns(of("lengths", lambda k: F.transform(name[k, "found"], lambda body, i: (
        F.length(F.col(name[k, "gaps"])[i]) + F.length(body)).cast("bigint"))))
    out = out.withColumns(of("starts", lambda k: _block_totals(name[k, "lengths"], _sum)))
    out = out.withColumns({k: found(k) for k in patterns})
    return out.drop(*name.values())


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, body: Column) -> Column:
    digits = F.regexp_replace(body, "[^0-9]+", "")
    if kind == "ip":
        return body.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), bind(digits, _luhn)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _with_spans(docs: DataFrame, spans: str, candidates: str) -> DataFrame:
    """Adds the spans of the four fixed kinds, by start, then kind, and the runs of letters and digits outside them."""
    text = F.coalesce("text", F.lit(""))
    possible = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"),
                "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), "phone": F.contains(text, F.lit("+")),
                "credential": text.rlike(CREDENTIAL)}
    column = {k: fresh_name(docs, k) for k in possible}
    out = _with_matches(docs, {column[k]: F.when(p, text) for k, p in possible.items()},
                        {column[k]: PATTERNS.get(k, CREDENTIAL) for k in possible})

    def of(rank: int, kind: str) -> Column:
        valid = F.filter(column[kind], lambda m: _valid(kind, m["body"]))
        return F.transform(valid, lambda m: F.struct(m["start"], F.lit(rank), F.lit(kind), m["end"])).cast(_SPANS)

    out = out.withColumn(spans, F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)])))
    return _with_outside(out, column["credential"], spans, candidates).drop(*column.values())


def _with_outside(docs: DataFrame, found: str, spans: str, name: str) -> DataFrame:
    """Adds the matches that overlap none of the spans.

    Both go into one row by start.  As matches do not overlap each other, one is
    free if all spans before it have ended and what follows starts after it.
    """
    row, ends, ended = (fresh_name(docs, x) for x in ("row", "ends", "ended"))
    item = f"struct<start:bigint,is_match:int,end:bigint,m:{_MATCH[6:-1]}>"
    one_row = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"], F.lit(0), s["end"], F.lit(None)).cast(item)),
        F.transform(found, lambda m: F.struct(m["start"], F.lit(1), m["end"], m).cast(item))))

    def free(ended: Column, x: Column, i: Column) -> Column:
        last = F.greatest(ended[F.floor(i / BLOCK).cast("int")], _in_block(ends, i, _max))
        following = F.coalesce(F.get(F.col(row), i + 1)["start"], x["end"])
        return (x["is_match"] == 1) & (last <= x["start"]) & (following >= x["end"])

    either = (F.size(spans) == 0) | (F.size(found) == 0)
    out = docs.withColumn(row, F.when(~either, one_row))
    out = out.withColumn(ends, F.transform(row, lambda x: F.when(x["is_match"] == 0, x["end"]).otherwise(0)))
    out = out.withColumn(ended, _block_totals(ends, _max))
    outside = bind(F.col(ended), lambda ended: F.filter(row, lambda x, i: free(ended, x, i)))
    return out.withColumn(name, F.when(either, F.col(found)).otherwise(
        F.transform(outside, lambda x: x["m"]))).drop(row, ends, ended)


def _digit_share(body: Column) -> Column:
    return F.length(F.regexp_replace(body, "[^0-9]+", "")) / F.length(body)


def votes(m: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 credential, -1 not, 0 no opinion."""
    body, left = m["body"], F.lower(m["left"])
    return {
        "format": F.when(body.rlike(KEY_FORMATS), 1).otherwise(0),
        "gazetteer": F.when(left.rlike(rf"(?:{CREDENTIAL_WORDS})[a-z_ ]{{0,4}}[=:\"' ]{{1,4}}$"), 1)
        .when(left.rlike(r"[a-z]{2},? $"), -1).otherwise(0),
        "context": F.when(left.rlike(r"[=:][\"' ]{0,2}$"), 1).when(left.rlike(r"[/.#?&_-]$"), -1).otherwise(0),
        "make_up": F.when((F.length(body) >= 12) & _digit_share(body).between(0.15, 0.85), 1)
        .when(body.rlike("^(?:[A-Za-z]+[0-9]{1,4}|[0-9]{1,4}[A-Za-z]+)$"), -1).otherwise(0),
    }


def features(m: Column) -> dict[str, Column]:
    """What the final classifier sees; each feature has a handful of values."""
    body, left = m["body"], m["left"]
    changes = F.length(F.regexp_replace(F.regexp_replace(body, "[0-9]+", "0"), "[A-Za-z]+", ""))
    return {
        "length": F.least(F.length(body) / 4, F.lit(10)).cast("int").cast("string"),
        "digits": F.floor(_digit_share(body) * 5).cast("string"),
        "changes": F.least(changes, F.lit(6)).cast("string"),
        "letters": F.when(body.rlike("^[A-Z0-9]+$"), "upper").when(body.rlike("^[a-z0-9]+$"), "lower").otherwise("mixed"),
        "before": F.when(left.rlike("[=:][\"' ]{0,2}$"), "assigned").when(left.rlike("[\"']$"), "quoted")
        .when(left.rlike(r"\s$"), "space").when(left == "", "start").otherwise("other"),
    }


def estimate_votes(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of a credential for each combination of votes, by expectation-maximisation.

    ``patterns`` counts the candidates of each combination.  Labelers are taken
    as independent given the truth; the start is a majority vote.
    """
    belief = {p: 1 / (1 + 2.718 ** (-2 * sum(p))) for p in patterns}
    for _ in range(rounds):
        yes = {p: n * belief[p] for p, n in patterns.items()}
        no = {p: n - yes[p] for p, n in patterns.items()}
        ratio = {}
        for k in range(len(next(iter(patterns), ()))):
            for v in (-1, 0, 1):
                rate = [(1 + sum(n for p, n in side.items() if p[k] == v)) / (3 + sum(side.values())) for side in (yes, no)]
                ratio[k, v] = log(rate[0] / rate[1])
        prior = log((1 + sum(yes.values())) / (1 + sum(no.values())))
        score = {p: prior + sum(ratio[k, v] for k, v in enumerate(p)) for p in patterns}
        belief = {p: 1 / (1 + 2.718281828 ** -max(-50.0, min(50.0, s))) for p, s in score.items()}
    return belief


def _lookup(values: dict[str, float], key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) if values else F.lit(None)
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0)) if values else F.lit(0.0)


def learn_credentials(candidates: DataFrame) -> dict[str, float]:
    """Log-odds for each feature value (``name=value``; "" has the prior) from unlabelled candidates.

    ``candidates`` has one column ``m`` with a candidate in each row.
    """
    m = F.col("m")
    seen = candidates.select(*[v.alias(k) for k, v in votes(m).items()],
                             *[v.alias(f"is_{k}") for k, v in features(m).items()])
    names, kinds = list(votes(m)), [f"is_{k}" for k in features(m)]
    # All combinations of votes and feature values: a fixed number, however large the corpus.
    seen = stored(seen.groupBy(*names, *kinds).count())
    belief = estimate_votes({tuple(r[:-1]): r[-1] for r in seen.groupBy(*names).agg(F.sum("count")).collect()})
    key = F.concat_ws(",", *[F.col(n).cast("string") for n in names])
    yes = _lookup({",".join(map(str, p)): b for p, b in belief.items()}, key) * F.col("count")
    value = F.explode(F.array(F.lit(""), *[F.concat(F.lit(k[3:] + "="), F.col(k)) for k in kinds]))
    sums = {r["value"]: (r["yes"], r["n"] - r["yes"]) for r in seen.select(value.alias("value"), yes.alias("yes"), "count")
            .groupBy("value").agg(F.sum("yes").alias("yes"), F.sum("count").alias("n")).collect()}
    all_yes, all_no = sums.get("", (0.0, 0.0))
    odds = {v: log((y + 1) / (all_yes + 10)) - log((n + 1) / (all_no + 10)) for v, (y, n) in sums.items()}
    return odds | {"": log((all_yes + 1) / (all_no + 1))}


def is_credential(m: Column, odds: dict[str, float]) -> Column:
    """The final classifier's decision on one candidate."""
    score = F.lit(odds.get("", 0.0))
    for name, value in features(m).items():
        score = score + _lookup({v: o for v, o in odds.items() if v.startswith(name + "=")},
                                F.concat(F.lit(name + "="), value))
    return score > 0


def _with_credentials(spans: Column, candidates: Column, odds: dict[str, float]) -> Column:
    found = F.transform(F.filter(candidates, lambda m: is_credential(m, odds)), lambda m: F.struct(
        m["start"], F.lit(len(KINDS)), F.lit("credential"), m["end"])).cast(_SPANS)
    return F.array_sort(F.concat(spans, found))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _found(docs: DataFrame) -> DataFrame:
    """doc_id with its pattern spans and credential candidates: all that the texts are read for."""
    return _with_spans(docs.select("doc_id", "text"), "spans", "candidates").drop("text")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the count of each fixed kind, a digest of those spans, and all spans.

    ``docs`` needs doc_id and text; other columns are ignored.
    """
    found = stored(_found(docs))
    odds = learn_credentials(found.select(F.explode("candidates").alias("m")))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(_with_credentials(F.col("spans"), F.col("candidates"), odds)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of its texts replaced by the kind in brackets, e.g. ``[EMAIL]``.

    NULL texts stay NULL.  A column n_chars, where there is one, is set to the
    new length.  All other columns stay as they are.
    """
    # explode would have Spark filter on the candidates' size first and so work them out twice.
    odds = learn_credentials(stored(_found(docs).select(F.explode_outer("candidates").alias("m"))).where("m IS NOT NULL"))
    spans, candidates, ends, ended, cuts, parts, new = (
        fresh_name(docs, x) for x in ("spans", "candidates", "ends", "ended", "cuts", "parts", "text"))
    out = _with_spans(docs, spans, candidates)
    out = out.withColumn(spans, _with_credentials(F.col(spans), F.col(candidates), odds))
    out = out.withColumn(ends, F.transform(spans, lambda s: s["end"])).withColumn(ended, _block_totals(ends, _max))

    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    # Each span with the end of those before it; one that starts within an earlier span adds no kind of its own.
    pieces = bind(F.col(ended), lambda ended: F.transform(spans, lambda s, i: F.struct(
        F.greatest(ended[F.floor(i / BLOCK).cast("int")], _in_block(ends, i, _max)).alias("start"),
        s["start"].alias("end"), s["kind"].alias("kind"))))
    out = out.withColumn(cuts, F.filter(pieces, lambda c: c["end"] >= c["start"]))
    # Finding a position takes a walk through the text, so each block of spans first gets its own part of it.
    groups = F.transform(F.sequence(F.lit(1), F.greatest(F.size(cuts), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(cuts, i, F.lit(BLOCK)))
    out = out.withColumn(parts, F.transform(groups, lambda g: F.struct(
        g.alias("cuts"), cut(F.col("text"), g[0]["start"], F.element_at(g, -1)["end"]).alias("text"))))
    filled = F.transform(parts, lambda p: F.array_join(F.transform(p["cuts"], lambda c: F.concat(
        cut(p["text"], c["start"] - p["cuts"][0]["start"], c["end"] - p["cuts"][0]["start"]),
        F.lit("["), F.upper(c["kind"]), F.lit("]"))), ""))
    rest = F.substring("text", (F.array_max(ends) + 1).cast("int"), F.length("text"))
    out = out.withColumn(new, F.when(F.size(spans) == 0, F.col("text")).otherwise(F.concat(F.array_join(filled, ""), rest)))
    changed = {"text": F.col(new), "n_chars": F.when(F.col(new) == F.col("text"), F.col("n_chars")).otherwise(
        F.length(new)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": F.col(new)}
    return out.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every row of ``documents``."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
