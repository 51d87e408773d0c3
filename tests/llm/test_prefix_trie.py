"""The prefix trie against plain Python, on small invented conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from paysift.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string"


def chats() -> dict[int, tuple]:
    """Conversations made up for the test: many share their opening, and a third are the same one."""
    rng = random.Random(11)
    out = {}
    for i in range(0, 600, 2):
        turns = [("user" if d % 2 == 0 else "assistant", rng.choice(["", "a", "bé", "ccc"])) for d in range(rng.randint(1, 6))]
        out[i - 100] = tuple(turns) if i % 3 else (("user", "hello"), ("assistant", "hi"))
    out[900] = tuple(("user", str(d % 3)) for d in range(1500))
    return out


def trie(known: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(known):
        for d in range(len(known[i]) + 1):
            members[known[i][:d]].append(i)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]].append(node)
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(i) for i in m if len(known[i]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


@pytest.mark.parametrize("size", [7, 1024])
def test_trie_equals_all_prefixes(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", size)
    known = chats()
    rows = [(i, d or None, role, text or None, "n", "d") for i, turns in known.items()
            for d, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "in no conversation", "n", "d"))
    silent = spark.createDataFrame([(5001,), (-7000,), (-98,)], "conv_id bigint")
    got = prefix_trie.build(spark.createDataFrame(rows, SCHEMA).repartition(6), silent).collect()
    want = trie(known | {5001: (), -7000: ()})
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_repeated_rows_are_further_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "x", "", "")] * 2 + [(2, 0, "user", "x", "", "")], SCHEMA)
    assert set(map(tuple, prefix_trie.build(rows).collect())) == trie({1: (("user", "x"),) * 2, 2: (("user", "x"),)})


def test_no_conversations(spark):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).isEmpty()
