"""Token counts against a plain byte-pair encoder, on texts and a vocabulary made up for the tests."""

from __future__ import annotations

import base64
import random

import pytest
import regex

from salesyard.llm import token_totals

MERGES = [b"th", b"the", b" t", b"  ", b"    ", b"\n\n", b" \n", b"ab", b"aba", b" ab", "é".encode()]
RANKS = {**{bytes([i]): i for i in range(256)}, **{m: 256 + i for i, m in enumerate(MERGES)}}


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "toy.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in RANKS.items()))
    return str(path)


def plain_count(text):
    total = 0
    for piece in regex.findall(token_totals.PATTERN, text):
        parts = [bytes([b]) for b in piece.encode()]
        while True:
            ranks = [(RANKS.get(a + b, 10**9), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            if not ranks or min(ranks)[0] == 10**9:
                break
            at = min(ranks)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        total += len(parts)
    return total


def test_counts_match_a_plain_encoder(spark, vocabulary):
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(["the", "ab", "a", " ", "  ", "\n", "\t", "é", "7", "!", "\xa0", "it's"], k=rnd.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "the" + " " * 1500 + "the", " \n" * 900, "a" + "\n" * 1200 + "!", " " * 999, " " * 1000, "　" * 1001 + " 7"]
    rows = [(i, "s", "en", t, 1) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string, tokens int")
    got = {r["doc_id"]: r["tokens"] for r in token_totals.count_tokens(docs, vocabulary).collect()}
    assert got == {i: plain_count(t or "") for i, _, _, t, _ in rows}
    assert token_totals.count_tokens(docs.where("false"), vocabulary).count() == 0


def test_millions_of_spaces_are_counted(spark, vocabulary):
    docs = spark.createDataFrame([(1, "s", "en", " " * 5_000_000 + "the")], "doc_id bigint, source string, lang string, text string")
    # All but the last space make tokens of four, with two and one over; the last one stands before the word.
    assert token_totals.count_tokens(docs, vocabulary).first()["tokens"] == 4_999_999 // 4 + 2 + plain_count(" the")
