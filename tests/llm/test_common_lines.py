"""Dropping common lines, against a plain Python version on texts made up for the tests."""

from __future__ import annotations

import random
import string
from collections import Counter

import pytest

from salesyard.llm.common_lines import drop_common_lines

DOCS = "doc_id bigint, text string, n bigint, h string, dropped int"
STRIPPED = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(texts, min_documents, min_chars):
    split = [(t or "").split("\n") for t in texts]
    keys = [[x.strip(STRIPPED).translate(LOWER) for x in lines] for lines in split]
    held = Counter(k for ks in keys for k in set(ks))
    gone = {k for k, n in held.items() if n >= min_documents and len(k) >= min_chars}
    return [(len(lines), sum(k in gone for k in ks), "\n".join(x for x, k in zip(lines, ks, strict=True) if k not in gone))
            for lines, ks in zip(split, keys, strict=True)]


def check(spark, texts, min_documents=10, min_chars=1, ids=None):
    ids = ids or list(range(len(texts)))
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in zip(ids, texts, strict=True)], DOCS)
    got = drop_common_lines(docs, min_documents, min_chars).collect()
    by_text = sorted((str(i), *rest) for i, *rest in got)
    assert by_text == sorted((str(i), *e) for i, e in zip(ids, expected(texts, min_documents, min_chars), strict=True))


@pytest.mark.parametrize("min_chars", [1, 4])
def test_lines_of_ten_documents_go(spark, min_chars):
    rnd = random.Random(5)
    pool = ["Home", " home\t", "HOME\r", "Élan", "élan", "", "  ", "ab", "a b", "\x0bab\x0c", "rare", "😀", "İ"]
    texts = ["\n".join(rnd.choices(pool, k=rnd.randint(0, 9))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n", "home", "home\nhome", "\n".join(f"own {i}\nhome" for i in range(5000))]
    check(spark, texts, min_chars=min_chars)


def test_nine_documents_keep_their_line_however_often_it_repeats(spark):
    check(spark, ["same\nsame\nother"] * 9)
    check(spark, ["same\nsame\nother"] * 10)


def test_rows_that_repeat_or_miss_an_id_are_documents_of_their_own(spark):
    check(spark, ["x\ny", "x\nz", "x", "y\nx\nx"] * 4, ids=[1, 1, None, None] * 4)


def test_many_common_lines_and_none(spark):
    check(spark, ["\n".join(f"line {(i * 7 + j) % 1500}" for j in range(300)) for i in range(60)])
    check(spark, ["only", "texts", "apart"])


def test_empty_table(spark):
    check(spark, [])
