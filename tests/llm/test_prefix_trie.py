"""The conversation trie against plain dictionaries. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from msgflow.llm import prefix_trie as module
from msgflow.llm.prefix_trie import prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(n[:-1] == node for n in members if n),
                sum(n not in parents for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(2)
    turn = lambda: (r.choice(["user", "assistant"]), r.choice(["yes", "no", "", "vielleicht später"]))
    trunk = [turn() for _ in range(30)]
    convs = {i: trunk[: r.randint(0, 30)] + [turn() for _ in range(r.choice([0, 0, 1, 3, 9]))] for i in range(40)}
    convs |= {i: trunk[:17] for i in range(100, 140)}
    return convs | {7_000_000: trunk[:17], 8: [], 9: [("user", "x" * 50_000)]}


def as_rows(conversations):
    rows = [(c, k, *turn, "d", "n") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    return [(c, None if k == 0 else k, role or None, text or None, d, n) for c, k, role, text, d, n in rows]


@pytest.mark.parametrize("segment", [1 << 16, 5])
def test_equals_plain_trie(spark, conversations, monkeypatch, segment):
    monkeypatch.setattr(module, "_SEGMENT", segment)
    turns = spark.createDataFrame(as_rows(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, trie_report(turns, ids).collect()), key=str) == plain_trie(conversations)


@pytest.mark.parametrize("block", [1, 2, 50])
def test_block_length_does_not_change_the_trie(spark, conversations, block):
    some = {c: t for c, t in conversations.items() if t and c < 20}
    nodes, ends = prefix_trie(spark.createDataFrame(as_rows(some), SCHEMA), block=block)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert sorted(map(tuple, nodes.select(columns).collect()), key=str) == sorted((r[:-1] for r in plain_trie(some)), key=str)
    assert ends.count() == len(some)


def test_repeated_turns_and_missing_numbers(spark):
    rows = [(1, 0, "user", "a", None, None)] * 2 + [(2, 0, "user", "a", None, None), (None, 0, "user", "b", None, None)]
    got = trie_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_no_conversations(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).collect() == []
