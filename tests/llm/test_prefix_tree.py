"""The tree of conversation prefixes against one built from whole conversations in Python."""

import hashlib
import random

import pytest

from quarry.llm import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, c string, p string, d string"


def expected(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(m[:-1] == n for m in members if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(m[:-1] == node for m in members if m),
                     sum(map(leaf, below)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def as_rows(conversations):
    return [(c, i, r or None, t or None, "clash", "clash", "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]


@pytest.mark.parametrize("most_bits", [27, 16])
def test_tree_matches_one_built_in_memory(spark, monkeypatch, most_bits):
    # Made-up turns from a small set, so that conversations share openings, repeat each other or stop early.
    rng = random.Random(most_bits)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a", "bé", "long 😀"]))
    conversations = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in rng.sample(range(-5, 10 ** 6), 60)}
    conversations |= {2 * 10 ** 6 + i: [("user", "same"), ("user", "copy")] * 2 for i in range(20)} | {3 * 10 ** 6: [("user", "x" * 100_000)] * 300}
    monkeypatch.setattr(prefix_tree, "MOST_BITS", most_bits)
    turns = spark.createDataFrame(as_rows(conversations), TURNS).repartition(5)
    found = prefix_tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_a_full_sketch_changes_no_result(spark, monkeypatch):
    rng = random.Random(3)
    conversations = {c: [("user", str(rng.randint(0, 3))) for _ in range(rng.randint(1, 5))] for c in range(50)}
    monkeypatch.setattr(prefix_tree, "places", lambda digests, bits: [digests.view("u8") * 0])
    found = prefix_tree.prefix_tree(spark.createDataFrame(as_rows(conversations), TURNS))
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_empty_and_nameless_rows(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_tree.prefix_tree(nothing).count() == 0
    silent = prefix_tree.prefix_tree(nothing, spark.createDataFrame([(7,), (None,), (5,), (7,)], "conv_id long")).collect()
    assert list(map(tuple, silent)) == expected({5: [], 7: []})
    nameless = spark.createDataFrame([(None, 1, "user", "a", None, None, None)] * 2 + as_rows({4: [("user", "b")] * 2}), TURNS)
    assert sorted(map(tuple, prefix_tree.prefix_tree(nameless).collect()), key=str) == expected({4: [("user", "b")] * 2})
