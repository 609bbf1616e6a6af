"""Repair of damaged conversations with the fewest edits, each recorded in an audit.

A sound conversation has an optional system turn, then user and assistant in
turn, ending with the assistant.  Roles go by their first letter.  A turn may be

* K, kept, free of charge;
* R, given the role that fits, for 3;
* D, deleted, for 4; blank turns and repeats of an earlier turn must go;
* and empty turns may be inserted anywhere (I) for 3 each.

A turn that breaks off without closing punctuation adds 3 unless it is deleted.
Of the cheapest ways to repair a conversation, the one whose audit (its edits'
letters in order) comes first in ASCII is taken.

The search is a shortest path over the turns with four states (what may come
next).  Audits grow with every turn, so they are kept as linked nodes: each state
points at its last edit, and common beginnings exist once.  Every node has a
rolling hash of its audit and its ancestors 1, 2, 4... steps back.  Ties are
decided by looking up the longest common beginning of two audits through these
ancestors; equal hashes are verified letter by letter, each stretch once.

A conversation can be far longer than a task may hold.  All turns are therefore
numbered in one global order and cut into chunks.  A chunk is searched from every
state that it may start in, and the results are joined up per conversation.
Only letters, not texts, come together for that.

Turns are ordered by number, NULLs first, then by role and text.  A NULL role or
text counts as empty.  Turns without conv_id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesyard.llm.columns import WHITESPACE
from salesyard.llm.stored import stored
from salesyard.operators.keys import add_surrogate_key

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
CHUNK_TURNS = 4096
ROWS_PER_RANGE = 50_000

# States: at the start, after system, after user, after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FITTING = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_SOUND_ENDS = (0, 3)
_SOUND_PAIRS = ("su", "ua", "au")
_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Audits:
    """Edit letters as linked nodes; node 0 is the empty audit."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]
        self._same: set[tuple[int, int]] = set()

    def add(self, parent: int, letter: str) -> int:
        """The audit ``parent`` with one more edit."""
        up, at, step = [], parent, 0
        while True:
            up.append(at)
            if step >= len(self.up[at]):
                break
            at, step = self.up[at][step], step + 1
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * _BASE + ord(letter)) % _MODULUS)
        self.up.append(up)
        return len(self.up) - 1

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))

    def _verified(self, a: int, b: int) -> bool:
        walked = []
        while a != b and (a, b) not in self._same:
            if self.letter[a] != self.letter[b]:
                return False
            walked.append((a, b))
            a, b = self.up[a][0], self.up[b][0]
        self._same.update(walked)
        return True

    def before(self, x: int, y: int) -> bool:
        """Whether the audit ``x`` comes before ``y`` in ASCII order."""
        a, b = x, y
        for k in reversed(range(abs(self.depth[a] - self.depth[b]).bit_length())):
            if self.depth[a] - self.depth[b] >= 1 << k:
                a = self.up[a][k]
            elif self.depth[b] - self.depth[a] >= 1 << k:
                b = self.up[b][k]
        if self.hash[a] == self.hash[b]:
            return self.depth[x] < self.depth[y] if self._verified(a, b) else self.text(x) < self.text(y)
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                a, b = self.up[a][k], self.up[b][k]
        if not self._verified(self.up[a][0], self.up[b][0]):
            return self.text(x) < self.text(y)
        return self.letter[a] < self.letter[b]


def cheapest_paths(codes: str, entry: int, opening: bool) -> dict[int, tuple[int, str]]:
    """For each state that a chunk can end in, the cheapest cost and audit from state ``entry``.

    ``codes`` holds two letters per turn: its role's initial and its fault (b
    blank, d duplicate, t truncated).  ``opening`` allows inserts before the first turn.
    """
    audits = Audits()
    states = {entry: (0, 0)}

    def offer(to: dict, state: int, cost: int, parent: int, letter: str) -> bool:
        held = to.get(state)
        if held and cost > held[0]:
            return False
        node = audits.add(parent, letter)
        if held and cost == held[0] and not audits.before(node, held[1]):
            return False
        to[state] = cost, node
        return True

    def insert(to: dict) -> dict:
        changed = list(to)
        while changed:
            state = changed.pop()
            cost, node = to[state]
            after = _FITTING[state][1]
            if offer(to, after, cost + INSERT_COST, node, INSERT):
                changed.append(after)
        return to

    if opening:
        insert(states)
    for initial, fault in zip(codes[::2], codes[1::2], strict=True):
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in states.items():
            offer(after, state, cost + DELETE_COST, node, DELETE)
            if fault not in "bd":
                cost += TRUNCATED_COST * (fault == "t")
                if (state, initial) in _NEXT:
                    offer(after, _NEXT[state, initial], cost, node, KEEP)
                offer(after, _FITTING[state][1], cost + REROLE_COST, node, REROLE)
        states = insert(after)
    return {state: (cost, audits.text(node)) for state, (cost, node) in states.items()}


_PATHS = "array<struct<entry int, exit int, cost bigint, audit string>>"


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield b.drop(columns="opening").assign(paths=[
            [{"entry": e, "exit": x, "cost": cost, "audit": audit}
             for e in ((0,) if opening else range(4)) for x, (cost, audit) in cheapest_paths(codes, e, opening).items()]
            for codes, opening in zip(b["codes"], b["opening"], strict=True)])


def _unshared(a, b) -> tuple[str, str]:
    """What follows the common beginning of two linked lists of audits."""
    left, right = [], []
    while a is not b:
        left.append(a[2]["audit"])
        right.append(b[2]["audit"])
        a, b = a[1], b[1]
    return "".join(reversed(left)), "".join(reversed(right))


def joined_path(chunks: list) -> list:
    """The path through each of a conversation's chunks that together are the cheapest repair."""
    states = {0: (0, None, None)}  # cost, the chunk before, the path through this chunk
    for chunk in chunks:
        after: dict = {}
        for path in chunk["paths"]:
            if path["entry"] in states:
                before = states[path["entry"]]
                new, held = (before[0] + path["cost"], before, path), after.get(path["exit"])
                if held and new[0] == held[0]:
                    mine, its = _unshared(new, held)
                    held = held if its <= mine else None
                if not held or new[0] < held[0]:
                    after[path["exit"]] = new
        states = after
    ends = [states[s] for s in _SOUND_ENDS if s in states]
    least = min(e[0] for e in ends)
    ends = [e for e in ends if e[0] == least]
    end = ends[0]
    if len(ends) > 1:
        mine, its = _unshared(*ends)
        end = ends[0] if mine <= its else ends[1]
    out = []
    while end[2] is not None:
        out.append(end[2])
        end = end[1]
    return out[::-1]


_CHUNKS = "conv_id bigint, start bigint, codes string, entry int, audit string, cost bigint, illegal bigint"


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for conv, chunks in zip(b["conv_id"], b["chunks"], strict=True):
            last = ""
            for chunk, path in zip(chunks, joined_path(chunks), strict=True):
                roles = last + chunk["codes"][::2]
                illegal = sum(roles[i:i + 2] not in _SOUND_PAIRS for i in range(len(roles) - 1))
                rows.append((conv, chunk["start"], chunk["codes"], path["entry"], path["audit"], path["cost"], illegal))
                last = roles[-1]
        yield pd.DataFrame(rows, columns=["conv_id", "start", "codes", "entry", "audit", "cost", "illegal"])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that are left or new: the number ``at`` of the turn kept, and the role if it is another."""
    for b in batches:
        rows = []
        for conv, start, codes, state, audit in zip(b["conv_id"], b["start"], b["codes"], b["entry"], b["audit"], strict=True):
            at = start
            for i, letter in enumerate(audit):
                if letter != DELETE:
                    role, after = _FITTING[state]
                    state = _NEXT[state, codes[2 * (at - start)]] if letter == KEEP else after
                    rows.append((conv, 8 * start + i, None if letter == INSERT else at, None if letter == KEEP else role))
                at += letter != INSERT
        out = pd.DataFrame(rows, columns=["conv_id", "position", "at", "new_role"])
        yield out.astype({"at": "Int64"})


class Repair(NamedTuple):
    """One row of findings per conversation, and the turns of the repaired conversations."""

    audits: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame) -> Repair:
    """Repairs every conversation of ``rows``, which has conv_id, turn, role and text.

    ``audits`` has conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbouring turns whose roles cannot follow each other), cost and audit.
    ``turns`` has conv_id, position (increasing within a conversation), role and text.
    """
    told = rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    ordered = stored(add_surrogate_key(told, ["conv_id", "turn", "role", "text"], "at", ROWS_PER_RANGE).df)
    first = ordered.groupBy("conv_id", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).agg(
        F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    visible, initial = F.btrim("text", F.lit(WHITESPACE)), F.substring("role", 1, 1)
    fault = (F.when(visible == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    marked = stored(ordered.join(first, "at", "left").select(
        "conv_id", "turn", "at", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial")))

    chunk = F.floor((F.col("at") - 1) / CHUNK_TURNS)
    code = F.struct("at", F.concat("initial", "fault").alias("code"))
    chunks = marked.groupBy("conv_id", chunk.alias("chunk")).agg(
        F.min("at").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(code)), lambda c: c["code"]), "").alias("codes"))
    opening = F.col("chunk") == F.min("chunk").over(Window.partitionBy("conv_id"))
    searched = chunks.select("conv_id", "start", "codes", opening.alias("opening")).mapInPandas(
        _searched, f"conv_id bigint, start bigint, codes string, paths {_PATHS}")
    joined = stored(searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes", "paths"))).alias("chunks"))
                    .mapInPandas(_joined, _CHUNKS))

    turn = F.col("turn")
    counted = marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "audit"))), lambda c: c["audit"]), "")
    costs = joined.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    edited = joined.mapInPandas(_edited, "conv_id bigint, position bigint, at bigint, new_role string")
    turns = edited.join(ordered.select("at", "role", "text"), "at", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(counted.join(costs, "conv_id"), turns)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for b in batches:
        done = []
        for c, role, text in zip(b["conv_id"], b["role"], b["text"], strict=True):
            if c != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = c, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"])


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's turns, as lines of ``role:text``.

    Turns are read in order, so no conversation is held in memory as a whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInPandas(_hashed, "conv_id bigint, sha256 string")
