"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from farebox.llm.prefix_trie import build_trie, ends_digests

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"


def made_up_conversations() -> dict[int, list[tuple]]:
    """Conversations that share beginnings, made up for the test: copies, a long shared start, snapshots, odd texts."""
    rng = random.Random(5)
    turns = [("user", "one two  three"), ("assistant", ""), ("", "a b c"), ("user", "x" * 5000), ("us", "er1"), ("use", "r1")]
    found = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(200)}
    start = [("user", f"turn {k}") for k in range(60)]
    found |= {200 + k: start[: k + 1] for k in range(60)}
    found |= {300 + k: start + [("user", str(k))] for k in range(30)}
    return found | {400 + k: start[:3] for k in range(50)}


def expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for beginning in sorted(members, key=len, reverse=True):
        leaves[beginning] = leaves[beginning] or 1
        if beginning:
            saved[beginning] += (len(members[beginning]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", beginning[-1][1]))
            for totals, own in ((children, 1), (leaves, leaves[beginning]), (saved, saved[beginning])):
                totals[beginning[:-1]] += own
    found = set()
    for beginning, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(beginning))
        parent = min(members[beginning[:-1]]) if beginning else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        found.add((min(own), len(beginning), parent, len(own), children[beginning], leaves[beginning], saved[beginning], digest))
    return found


def rows_of(trie) -> list[tuple]:
    nodes = trie.nodes.join(ends_digests(trie.ends), "path", "left")
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return [tuple(row) for row in nodes.select(*columns).collect()]


@pytest.mark.parametrize("container_turns", [1, 40, 1_000_000])
def test_equals_a_trie_built_turn_by_turn(spark, container_turns):
    conversations = made_up_conversations()
    rows = [(c, k, role, text, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = rows_of(build_trie(spark.createDataFrame(rows, SCHEMA), members, container_turns))
    assert len(got) == len(set(got))
    assert set(got) == expected(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None, "", 0), (1, 0, "user", "b", "", 0), (1, 0, "user", "b", "", 0), (2, None, "", "", "", 0), (None, 0, "user", "a", "", 0)]
    got = rows_of(build_trie(spark.createDataFrame(rows, SCHEMA)))
    assert {(row[0], row[1], row[3]) for row in got} == {(1, 0, 3), (1, 1, 2), (1, 2, 1), (1, 3, 1), (None, 1, 1)}


def test_very_many_ends_are_hashed_in_parts(spark):
    ids = [*range(0, 400_000, 1000), *range(70)]
    ends = spark.createDataFrame([(b"p", i) for i in ids], "path binary, conv_id long").distinct()
    want = hashlib.sha256(",".join(map(str, sorted(set(ids)))).encode()).hexdigest()
    assert [row["ends_sha256"] for row in ends_digests(ends).collect()] == [want]


def test_empty_table(spark):
    assert rows_of(build_trie(spark.createDataFrame([], SCHEMA))) == []
