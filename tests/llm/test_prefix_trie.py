"""The trie of conversation beginnings against direct calculation; all turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tillcast.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string, depth int"


def direct(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in convs:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(i)
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        done = ",".join(map(str, sorted(ends[path])))
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                    len(children), len(leaves), saved, sha256(done.encode()).hexdigest()))
    return out


def made_up(n):
    rng = random.Random(2)
    said = ["a", "b", "é🙂", "", None, "12"]
    convs = [(rng.randrange(10**6), [(rng.choice(["user", None]), rng.choice(said))
                                     for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))])
             for _ in range(n)]
    same = [("user", "hi"), ("assistant", "ho")]
    return convs + [(i, same) for i in range(50)] + [(77, None), (78, same * 60), (79, same * 61)]


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 1 << 18])
def test_nodes_match_direct_calculation(spark, shard_turns):
    convs = made_up(150)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in convs], SCHEMA).repartition(3)
    got = [tuple(r) for r in prefix_trie.prefix_trie(rows, shard_turns).collect()]
    assert sorted(map(str, got)) == sorted(map(str, direct(convs)))


def test_no_conversations_and_no_turns(spark):
    rows = spark.createDataFrame([(3, [], "x", 1), (2, None, "x", 1)], SCHEMA)
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0
    only = prefix_trie.prefix_trie(rows).collect()
    assert [tuple(r)[:7] for r in only] == [(2, 0, None, 2, 0, 1, 0)]


def test_turns_are_put_in_order(spark):
    turns = [(1, 1, "b", "2"), (1, None, None, None), (1, 0, "a", "1"), (1, 1, "a", "3"), (2, 5, "x", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.conversations_of(rows).collect()}
    assert got == {1: [("", ""), ("a", "1"), ("a", "3"), ("b", "2")], 2: [("x", "y")]}


def test_parentheses_close_where_a_stack_says():
    rng = np.random.default_rng(1)
    for n in (1, 3, 40, 500, 5000):
        opens, depth, left = [], 0, n
        while left or depth:
            up = left and (not depth or rng.random() < 0.52)
            opens.append(bool(up))
            depth, left = depth + (1 if up else -1), left - bool(up)
        stack, want = [], {}
        for i, up in enumerate(opens):
            if up:
                stack.append(i)
            else:
                want[stack.pop()] = i
        at = np.flatnonzero(opens)
        got = prefix_trie.Excess(np.array(opens)).findclose(at)
        assert got.tolist() == [want[i] for i in at.tolist()]
