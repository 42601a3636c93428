"""The trie of conversation openings on made-up turns: wide nodes, equal conversations and odd rows."""

from __future__ import annotations

import hashlib
import random

from genrecast.llm.prefix_trie import build_prefix_trie, ordered_turns

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, chain string"


def _plain(convs: dict) -> dict:
    """(smallest member, depth) -> members, children and digest, from plain tuples."""
    members: dict[tuple, list] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    digest = lambda k: hashlib.sha256(",".join(str(c) for c in sorted(members[k]) if convs[c] == k).encode()).hexdigest()
    children = {k: sum(len(m) == len(k) + 1 and m[: len(k)] == k for m in members) for k in members}
    return {(min(m), len(k)): (len(m), children[k], digest(k)) for k, m in members.items()}


def test_trie_of_wide_and_equal_conversations(spark):
    """300 first turns fill the largest node layout; a third of all conversations are the same."""
    draw = random.Random(1)
    convs = {i: (("user", f"question {i % 300}"),) * (i % 3 > 0) for i in range(450)}
    convs |= {1000 + i: (("user", "hello"), ("assistant", "hello"), ("user", "")) for i in range(300)}
    convs |= {2000 + i: tuple(("user", draw.choice("xyz")) for _ in range(draw.randrange(9))) for i in range(150)}
    rows = [(c, list(turns), 7, "x") for c, turns in convs.items()]
    for parts in (1, 6):
        found = build_prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
        assert {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.ends_sha256) for r in found} == _plain(convs)
        root = next(r for r in found if r.depth == 0)
        assert root.parent_conv_id is None and root.n_leaves == sum(r.n_children == 0 for r in found)


def test_odd_turns(spark):
    """Null roles, texts and turns, repeated rows, rows without a conversation, and no rows at all."""
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "b"), (None, 1, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in build_prefix_trie(ordered_turns(table)).collect())
    assert found == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0), (1, 3, 1, 0)]
    empty = spark.createDataFrame([(3, None, 1, "x")], SCHEMA)
    assert [tuple(r)[:5] for r in build_prefix_trie(empty).collect()] == [(3, 0, None, 1, 0)]
    assert build_prefix_trie(empty.limit(0)).count() == 0


def test_null_counts_as_empty_among_turns_of_one_number(spark):
    """The turns are made up: one conversation has nulls where the other has empty strings."""
    rows = [(1, 0, None, "b"), (1, 0, "", "a"), (1, 1, "user", None), (2, 0, "", "b"), (2, 0, None, "a"), (2, 1, "user", "")]
    found = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [[tuple(t) for t in r.turns] for r in found] == [[("", "a"), ("", "b"), ("user", "")]] * 2
