"""Corpus operators on small rows made up for the tests, against brute-force versions and round trips.

All texts, addresses, card numbers and credentials here are invented.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesyard.llm import (chat_format, near_copies, near_vectors, packing, personal_data, quality_rules,
                           repeated_passages, source_mix, token_totals, web_archive)
from salesyard.llm.components import components
from salesyard.llm.stored import new_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, words int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near-copies, shared passages, NULLs, empty and long texts, and clashing extra columns."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("aeioustrnl") for _ in range(rnd.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base, texts = text(40), text(150), [None, "", " \n\t ", "one two", "one two", "é 😀 ü", "x " * 300]
    texts += [base, base, base.replace(" ", "  ", 3), base + " " + text(3), text(4) + " " + base]
    texts += [f"{text(60)}\n{passage}\n{text(60)}" for _ in range(6)]
    texts += [text(rnd.randint(1, 300)) for _ in range(20)] + [text(5000)]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "x", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_plain_python(docs, rows, spark):
    labels = spark.createDataFrame([(1, None, 0)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    for doc, text, *_ in rows:
        w, seen = words_of(text), {}
        for i in range(len(w) - 4):
            seen.setdefault(tuple(w[i:i + 5]), []).append(i)
        covered = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.kept == (len(w) >= 10 and 100 * len(covered) <= 20 * len(w))


def test_allowed_rejections_are_exact_binomial_bounds(spark):
    for good, risk, alpha in ((50, 0.1, 0.05), (3000, 0.002, 0.05), (5000, 0.01, 0.001), (0, 0.1, 0.05)):
        below, k = 0.0, -1
        for i in range(good + 1):
            below += math.comb(good, i) * risk**i * (1 - risk) ** (good - i)
            if below > alpha:
                break
            k = i
        got = spark.range(1).select(quality_rules.allowed_rejections(F.lit(good), risk, F.lit(alpha))).first()[0]
        assert got == k


def test_cutoffs_reject_shouting_and_spare_good_text(spark):
    good = [(i, f"plain words number {i} go on and on in a calm voice here", "en") for i in range(4000)]
    poor = [(i, f"BUY!! NOW!! {i} OR!! NEVER!! CHEAP!! GOODS!! FOR!! ALL!! OF!! YOU!!", "en") for i in range(4000, 4300)]
    docs = spark.createDataFrame(good + poor, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 4000).cast("int").alias("quality"))
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(4000))


def test_languages_with_few_labels_take_pooled_cutoffs(spark):
    lang = lambda i: "en" if i % 10 else "da" if i % 20 else None
    good = [(i, f"plain words number {i} go on and on in a calm voice here", lang(i)) for i in range(1500)]
    poor = [(i, f"BUY!! NOW!! {i} OR!! NEVER!! CHEAP!! GOODS!! FOR!! ALL!! OF!! YOU!!", lang(i)) for i in range(1500, 1600)]
    unlabelled = [(1600, poor[0][1], "fi"), (1601, good[0][1], "fi")]
    docs = spark.createDataFrame(good + poor + unlabelled, "doc_id bigint, text string, lang string")
    labels = docs.where("doc_id < 1600").select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == {*range(1500), 1601}


def test_near_copies_match_shingle_overlap(docs, rows):
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    shingles = {d: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)} for d, t, *_ in rows if (w := words_of(t))}
    root = {d: d for d, *_ in rows}
    for _ in range(3):
        for a, x in shingles.items():
            for b, y in shingles.items():
                if len(x & y) >= 0.8 * len(x | y):
                    root[a] = min(root[a], root[b])
    assert got == root
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {d for d, r in root.items() if d == r}


def test_copies_edited_independently_join_through_their_original(spark):
    rnd = random.Random(11)
    original = [f"w{rnd.randrange(10**6)}" for _ in range(300)]

    def edited():  # about 0.86 similar to the original and 0.74 to each other
        words = list(original)
        for at in rnd.sample(range(5, 295, 6), 5):
            words[at] = f"w{rnd.randrange(10**6)}"
        return words

    texts = [edited() for _ in range(25)] + [original] + [edited() for _ in range(25)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    assert {r.class_id for r in near_copies.near_copy_classes(docs).collect()} == {0}


def test_groups_of_one_class_are_closed(spark):
    groups = spark.createDataFrame([(1, i) for i in range(100)] + [(2, 5), (2, 500)], "band bigint, doc_id bigint")
    root = spark.createDataFrame([(i, 0) for i in range(1, 100)], "id bigint, component bigint")
    assert {(r.band, r.doc_id, r.of) for r in near_copies._unsettled(groups, root).collect()} == {(2, 5, 0), (2, 500, 500)}


def test_rare_shingles_part_no_similar_pair(spark):
    rnd = random.Random(5)
    passage = [rnd.randrange(2**32) for _ in range(70)]
    texts = {i: passage + [rnd.randrange(2**32) for _ in range(30)] for i in range(60)}
    texts |= {100 + i: texts[i][:89] + [rnd.randrange(2**32) for _ in range(11)] for i in range(20)}
    rows = [(i, np.array(x, dtype=np.uint32).tobytes()) for i, x in texts.items()]
    groups = {}
    for r in near_copies.rare_groups(spark.createDataFrame(rows, "doc_id bigint, shingles binary")).collect():
        groups.setdefault(r.band, set()).add(r.doc_id)
    met = {(a, b) for g in groups.values() for a in g for b in g if a < b}
    assert met == {(i, 100 + i) for i in range(20)}


def test_components_join_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_personal_data_positions_and_redaction(spark):
    text = "😀 write ann.b@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256"
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "", 0)], "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    at = lambda s: f"{text.index(s)}:{text.index(s) + len(s)}"
    want = (f"email:{at('ann.b@mail.example.org')},phone:{at('+1 (555) 010-9999')},card:{at('4111 1111 1111 1111')},"
            f"ip:{at('10.0.0.255')}")
    assert got[1].spans == want and got[1].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[2].spans == got[3].spans == ""
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[1].text == "😀 write [EMAIL] or [PHONE], card [CARD] from [IP] not 10.0.0.256"
    assert clean[1].n_chars == len(clean[1].text) and clean[2].text is None


def test_votes_separate_two_groups():
    belief = personal_data.estimate_votes({(1, 1, 1): 50, (1, 1, 0): 20, (-1, -1, 0): 900, (0, -1, -1): 100})
    assert belief[1, 1, 1] > 0.95 and belief[-1, -1, 0] < 0.05


def test_mix_keeps_weights_at_every_block(spark):
    docs = spark.createDataFrame([(i, None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(3000)],
                                 "doc_id bigint, source string")
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    got = source_mix.mix_sources(docs, weights, block=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(got))) and len({r.doc_id for r in got}) == 3000
    seen = dict.fromkeys(weights, 0)
    for i, r in enumerate(got, 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - w * i) < 10 for s, w in weights.items())


@pytest.mark.parametrize("weights", [{"a": 0.6667, "b": 0.3318, "c": 0.0015}, {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}])
@pytest.mark.parametrize("length", [None, 700, 30_000])
def test_mix_is_never_a_block_away_from_exact_weights(spark, weights, length):
    docs = spark.createDataFrame([(i, "c" if i < 12 else "a" if i % 3 else "b") for i in range(3000)], "doc_id bigint, source string")
    got = source_mix.mix_sources(docs, weights, block=1, length=length).orderBy("position").collect()
    assert [r.position for r in got] == list(range(length or len(got)))
    assert length or len({r.doc_id for r in got}) == 3000
    seen = dict.fromkeys(weights, 0)
    for i, r in enumerate(got, 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - w * i) < 1 for s, w in weights.items())


def test_mix_keeps_small_weights(spark):
    source = lambda i: "none" if i < 7 else "tiny" if i < 12 else "big" if i % 3 else "small"
    docs = spark.createDataFrame([(i, source(i)) for i in range(20_000)], "doc_id bigint, source string")
    got = source_mix.mix_sources(docs, {"big": 0.7, "small": 0.2995, "tiny": 0.0005}, block=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(got))) and len({r.doc_id for r in got}) == 20_000
    at = {s: [r.position for r in got if r.source == s] for s in ("none", "tiny")}
    assert len(at["none"]) == 7 and abs(len(at["tiny"]) - 0.0005 * len(got)) <= 1
    assert max(np.diff(at["tiny"])) < len(got) / 3


def test_packing_keeps_the_order_of_stretches(spark):
    docs = spark.createDataFrame([(i * 7 % 400, f"text {i} of some words", "s", i) for i in range(400)],
                                 "doc_id bigint, text string, source string, place bigint")
    packed = packing.pack_documents(docs.orderBy("doc_id"), capacity=50, share_bytes=4000, order="place").collect()
    places = {}
    for r in packed:
        places.setdefault(r.share, []).extend(int(t.split()[1]) for t in r.texts)
    assert len(places) > 5 and [r.share for r in packed] == sorted(r.share for r in packed)
    assert [i for share in places.values() for i in sorted(share)] == list(range(400))


def test_packed_pieces_give_texts_back(docs, rows):
    packed = packing.pack_documents(docs, capacity=100).collect()
    pieces = {}
    for r in packed:
        assert r.n_words == sum(len(words_of(t)) for t in r.texts) <= 100
        copies = [t for t in r.texts if t]
        assert len(copies) == len(set(copies))
        for doc, first, text in zip(r.doc_ids, r.first_words, r.texts, strict=True):
            pieces.setdefault(doc, []).append((first, text))
    assert {d: "".join(t for _, t in sorted(p)) for d, p in pieces.items()} == {d: t or "" for d, t, *_ in rows}


def test_best_fit_takes_tightest_compatible_bin():
    assert packing.best_fit([8, 6, 2, 2], [None] * 4, ["a", "b", "a", None], 10) == [0, 1, 1, 0]


def test_best_fit_spreads_a_large_source_evenly():
    bins = packing.best_fit([5] * 4 + [1] * 20, ["a", "b", "c", "d"] + ["large"] * 20, [None] * 24, 10)
    held = [bins[4:].count(b) for b in set(bins)]
    assert max(held) == 5 and sum(held) == 20  # 40 words need 4 bins


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for doc, text, *_ in rows:
        w = words_of(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    for doc, text, *_ in rows:
        w = words_of(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc for j in range(i, i + 13)}
        assert got[doc].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))


def test_passage_search_stores_no_texts(docs, monkeypatch):
    seen, stored = [], repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda df: seen.extend(df.columns) or stored(df))
    repeated_passages.remove_repeated(docs)
    assert "key" in seen and "text" not in seen


def test_archives_round_trip(spark):
    long = "é\r\n\r\n<p>" * 9000
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
             (6, "u", "WARC/1.1\r\n" * 200)]
    path = new_folder(spark)
    web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert got[1].refers_to == 2 and got[1].payload is None
    assert {i: bytes(got[i].payload).decode() for i in range(2, 7)} == {i: h or "" for i, _, h in pages[1:]}


def test_every_row_has_a_record(spark):
    """Repeated rows, repeated ids with other payloads and NULL ids, against plain Python."""
    long, other = "<p>é</p>" * 300, "<b>x</b>" * 200
    pages = [(1, "u", long), (1, "u", long), (2, "u", long), (2, None, long), (2, "v", other), (3, "u", other), (3, "u", "short"),
             (3, "u", "short"), (None, "u", long), (None, "u", None), (4, "u", "x" * 999), (5, "u", "x" * 999)]
    path = new_folder(spark)
    web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = [tuple(r) for r in web_archive.describe(web_archive.read_archives(spark, path)).collect()]
    want, stored = [], set()
    for page, _, html in pages:
        body = (html or "").encode()
        newest = max(p or 0 for p, _, h in pages if h == html)
        first = len(body) < 1000 or page == newest and body not in stored
        if first:
            stored.add(body)
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "response" if first else "revisit", None if first else newest))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_pages_make_empty_archives(spark):
    path = new_folder(spark)
    web_archive.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert web_archive.describe(web_archive.read_archives(spark, path)).count() == 0


def test_vector_links_match_brute_force(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(300, 16))
    x[100:140] = x[5] + 0.05 * rnd.normal(size=(40, 16))
    x[200:210] = x[6]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[5].tolist(), None)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + odd
    got = near_vectors.near_vector_classes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    unit = near_vectors.unit(x.astype(np.float32))
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    want = {i: int(near[i].sum()) - 1 for i in range(300)} | {i: 0 for i in range(900, 904)}
    assert {r.vec_id: r.n_links for r in got.collect()} == want


def test_totals_follow_changes_and_ignore_repeats(spark):
    root, schema = new_folder(spark), "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
    old = spark.createDataFrame([(1, "a", "en", "t", 5), (2, "a", "en", "t", 7), (3, None, None, "t", 1)], schema)
    new = spark.createDataFrame([(1, "a", "en", "t", 6), (3, None, None, "t", 1)], schema)
    assert token_totals.totals(spark, root).count() == 0
    assert token_totals.commit(token_totals.changes(None, old), root, "one")
    assert not token_totals.commit(token_totals.changes(None, old), root, "one")
    token_totals.commit(token_totals.changes(old, new), root, "two")
    got = {(r.source, r.lang): (r.tokens, r.documents) for r in token_totals.totals(spark, root).collect()}
    assert got == {("a", "en"): (6, 1), (None, None): (1, 1)}


def test_only_maximal_conversations_stay(spark):
    # Invented chat turns: 1 begins 2, 3 equals 2, 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes?"), (3, 1, "bot", "yes?"), (3, 0, "user", "hi"),
             (3, 0, "user", "hi"), (4, 0, "user", None)]
    got = chat_format.maximal_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    assert {r.conv_id: r.text for r in got.collect()} == {
        2: "<|user|>\nhi<|end|>\n<|bot|>\nyes?<|end|>\n", 4: "<|user|>\n<|end|>\n"}


def test_turns_without_conversation_hide_no_other(spark):
    turns = [(1, 1, "user", "hello"), (None, 1, "user", "hello"), (None, 2, "user", "bye")]  # made up for the test
    got = chat_format.maximal_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    assert [(r.conv_id, r.n_turns) for r in got.collect()] == [(1, 1)]


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for out in (quality_rules.judge(empty, labels), quality_rules.keep_good(empty, labels), near_copies.near_copy_classes(empty),
                near_copies.drop_near_copies(empty), personal_data.find_personal_data(empty), personal_data.redact(empty),
                source_mix.mix_sources(empty), packing.pack_documents(empty), repeated_passages.remove_repeated(empty),
                near_vectors.near_vector_classes(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))):
        assert out.count() == 0


def test_a_shared_passage_makes_no_candidates(spark, monkeypatch):
    """500 texts share 85 of 100 shingles: each pair is below the limit, and none is compared."""
    rnd = random.Random(12)
    word = lambda: "".join(rnd.choice("aeioustrnl") for _ in range(9))
    passage = " ".join(word() for _ in range(89))
    texts = spark.createDataFrame([(i, passage + " " + " ".join(word() for _ in range(15))) for i in range(500)], "doc_id bigint, text string")
    groups = near_copies.rare_groups(texts.mapInPandas(near_copies._sequences, "doc_id bigint, size int, shingles binary"))
    assert groups.where("early").count() == 0
