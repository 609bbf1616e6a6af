"""Conversation repair against every possible edit and a plain dynamic program; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from salesyard.llm import conversation_repair as cr

TURNS = "conv_id bigint, turn bigint, role string, text string, cost int, at string"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    """(role, text, fault) of each turn in order."""
    out, seen = [], set()
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        said = text.strip(SPACE)
        out.append((role, text, "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "-"))
        seen.add((role, text))
    return out


def every_edit(turns):
    """The cheapest repair (cost, audit, roles) found by trying all edits of a short conversation."""
    inserts = [(3 * n, "I" * n, list(p), None) for n in range(3) for p in itertools.product(("user", "assistant"), repeat=n)]
    steps = [inserts]
    for role, _, fault in turns:
        broken = 3 * (fault == "t")
        kept = [(broken, "K", [role], 1), (3 + broken, "R", ["user"], 1), (3 + broken, "R", ["assistant"], 1)]
        steps += [[(4, "D", [], None)] + (kept if fault not in "bd" else []), inserts]
    best = None
    for way in itertools.product(*steps):
        found = sum(w[0] for w in way), "".join(w[1] for w in way), [r for w in way for r in w[2]]
        if (best is None or found < best) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r in found[2])):
            best = found
    return best


def plain(turns):
    """The cheapest repair with whole audits in the table: (cost, audit, lines)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    fitting = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def settle(table):
        for _ in range(3):
            for last, (cost, audit, lines) in list(table.items()):
                role = fitting[last]
                add(table, role[0], (cost + 3, audit + "I", (lines, f"{role}:")))
        return table

    def add(table, last, way):
        table[last] = min(table.get(last, way), way, key=lambda w: w[:2])

    table = settle({"": (0, "", None)})
    for role, text, fault in turns:
        new = {}
        for last, (cost, audit, lines) in table.items():
            add(new, last, (cost + 4, audit + "D", lines))
            if fault not in "bd":
                cost += 3 * (fault == "t")
                if role[:1] and role[:1] in follow[last]:
                    add(new, role[:1], (cost, audit + "K", (lines, f"{role}:{text}")))
                add(new, fitting[last][0], (cost + 3, audit + "R", (lines, f"{fitting[last]}:{text}")))
        table = settle(new)
    cost, audit, lines = min((table[s] for s in ("", "a") if s in table), key=lambda w: w[:2])
    out = []
    while lines:
        lines, line = lines
        out.append(line)
    return cost, audit, out[::-1]


def expected(conversations):
    out = {}
    for conv, turns in conversations.items():
        marked = faults(turns)
        numbers = {t for t, *_ in turns if t is not None}
        pairs = itertools.pairwise([r[:1] or "-" for r, *_ in marked])
        cost, audit, lines = plain(marked)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *[sum(f == k for *_, f in marked) for k in "bdt"],
                     sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


def check(spark, conversations):
    rows = [(c, *t, 1, "x") for c, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(rows)
    found = cr.repair_conversations(spark.createDataFrame(rows, TURNS))
    hashes = {r.conv_id: r.sha256 for r in cr.conversation_hashes(found.turns).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, hashes.get(r.conv_id))
           for r in found.audits.collect()}
    assert got == expected(conversations)


def damaged(rnd, length):
    roles = ["user", "assistant", "system", "tool", "", None, "agent"]
    texts = ["Yes.", "No?", "broken off", " ", None, "", "Well!\t", "é."]
    usual = [("user", f"Question {i}?") if i % 2 == 0 else ("assistant", f"Answer {i}.") for i in range(length)]
    return [(rnd.choice([i, i, i, i + 1, None]), *(u if rnd.random() < 0.6 else (rnd.choice(roles), rnd.choice(texts))))
            for i, u in enumerate(usual)]


def test_search_finds_the_cheapest_of_all_edits():
    rnd = random.Random(2)
    for _ in range(60):
        turns = faults(damaged(rnd, rnd.randint(0, 2)))
        cost, audit, roles = every_edit(turns)
        got = plain(turns)
        assert got[:2] == (cost, audit) and [x.split(":")[0] for x in got[2]] == roles


def test_random_conversations(spark):
    rnd = random.Random(3)
    check(spark, {c: damaged(rnd, rnd.randint(1, 12)) for c in range(300)})


@pytest.mark.parametrize("chunk", [1, 7])
def test_conversations_cut_into_chunks(spark, monkeypatch, chunk):
    monkeypatch.setattr(cr, "CHUNK_TURNS", chunk)
    monkeypatch.setattr(cr, "ROWS_PER_RANGE", 100)
    rnd = random.Random(4)
    check(spark, {c: damaged(rnd, rnd.choice([1, 3, 40])) for c in range(60)})


def test_colliding_hashes_change_nothing(monkeypatch):
    rnd = random.Random(5)
    codes = ["".join(rnd.choice("suaxu-") + rnd.choice("--tbd") for _ in range(30)) for _ in range(40)]
    right = [cr.cheapest_paths(c, 0, True) for c in codes]
    monkeypatch.setattr(cr, "_MODULUS", 3)
    assert [cr.cheapest_paths(c, 0, True) for c in codes] == right


def test_very_long_conversation_and_texts(spark):
    rnd = random.Random(6)
    check(spark, {1: damaged(rnd, 9000), 2: [(0, "user", "word " * 200_000 + "?"), (1, "assistant", "Fine.")],
                  3: [(None, "user", "Hm.")] * 50})


def test_empty_table_and_turns_without_conversation(spark):
    check(spark, {})
    found = cr.repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", 1, "x")], TURNS))
    assert not found.audits.count() and not found.turns.count()
