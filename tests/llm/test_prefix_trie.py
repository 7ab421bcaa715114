"""The trie of conversation prefixes against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from adpulse.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(talks):
    """Result rows for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(talks):
    return [(conv, i, role, text) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]


def test_random_talks_one_long_talk_and_many_copies(spark, monkeypatch):
    # The talks are made up for the test.
    rng = random.Random(5)
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(6))] for c in range(-40, 260)}
    talks |= {1000 + c: [("u", "same"), ("a", "same")] for c in range(150)}
    talks[5000] = [("u", str(i)) for i in range(700)]
    talks[5001] = talks[5000][:350] + [("a", "other")] * 9
    monkeypatch.setattr(prefix_trie, "_PIECE", 7)
    turns = spark.createDataFrame(rows_of(talks), SCHEMA).repartition(6)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        out = prefix_trie.prefix_trie(turns, everyone).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(out) == len({tuple(r) for r in out}) and {tuple(r) for r in out} == plain(talks)


def test_nulls_ties_extra_columns_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 0, "u", "b"), (2, 3, "", ""), (2, 3, "", ""), (None, 0, "u", "x"), (3, 9, "u", "b" * 70_000)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS range", "3 AS `a.b`", "4 AS tokens")
    expected = plain({1: [("", ""), ("u", "b")], 2: [("", ""), ("", "")], 3: [("u", "b" * 70_000)]})
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    only_root = prefix_trie.prefix_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only_root] == [(1, 0, 3, 1)]
