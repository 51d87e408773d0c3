"""Vector search and hard negatives against plain Python, on small invented vectors with odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paysift.llm import hard_negatives, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, part string"


def vectors(n: int = 300, width: int = 6) -> list[tuple]:
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = i % 4
        vector = [c + rng.gauss(0, 0.7) for c in centres[label]]
        if i % 3 == 0:
            vector = centres[0]  # a third of all vectors are the same one, so most scores tie
        rows.append((i, vector, label))
    rows += [(1000, None, 1), (1001, [0.5, None], 1), (1002, [math.nan] * width, 1), (1003, [math.inf] * width, 1),
             (1004, [0.0] * width, 2), (1005, [], 2), (1006, [2.0], 3), (1007, [3e30, -3e30], 0),
             (1008, [0.1] * (width + 2), None), rows[0], (None, [1.0], 1)]
    return [(*r, "s", "p") for r in rows]


def whole(rows: list[tuple], labelled: bool = False) -> dict[int, tuple[list[int], int | None]]:
    out = {}
    for i, vector, label, *_ in rows:
        if i is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        if label is not None or not labelled:
            out[i] = [min(max(math.floor(256 * x), -(1 << 24)), 1 << 24) for x in vector], label
    return out


def ranked(known: dict, anchor: int, keep) -> list[tuple[int, int]]:
    """(score, id) of all other rows that pass ``keep``, best first."""
    mine, label = known[anchor]
    found = [(sum(a * b for a, b in zip(mine, v)), i) for i, (v, l) in known.items() if i != anchor and keep(l, label)]
    return sorted(found, key=lambda x: (-x[0], x[1]))


@pytest.fixture(scope="module")
def rows(spark):
    # Floats of 32 bits, as the table holds them.
    table = spark.createDataFrame(vectors(), SCHEMA).repartition(5)
    return table, [tuple(r) for r in table.collect()]


@pytest.fixture(params=["one tile", "many tiles"])
def tiles(request, monkeypatch):
    if request.param == "many tiles":
        for name, value in (("BLOCK_QUERIES", 9), ("SHARD_ROWS", 8), ("FAN_IN", 3), ("STEP_SCORES", 20)):
            monkeypatch.setattr(vector_search, name, value)


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_search_equals_all_scores(rows, tiles, k):
    table, plain = rows
    known = whole(plain)
    want = {(q, n + 1, i, s) for q in known if q % 10 == 0
            for n, (s, i) in enumerate(ranked(known, q, lambda a, b: True)[:k])}
    got = vector_search.search(table, F.col("vec_id") % 10 == 0, k).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_negatives_equal_all_scores(rows, tiles):
    table, plain = rows
    known, want = whole(plain, labelled=True), set()
    for a in (i for i in known if i % 10 == 0):
        other = ranked(known, a, lambda x, y: x != y)
        for positive, p in ranked(known, a, lambda x, y: x == y)[:5]:
            inside = [(n, i) for n, i in other if 50 * positive <= 100 * n <= 95 * positive][:3]
            want |= {(a, p, k + 1, i, positive, n) for k, (n, i) in enumerate(inside)}
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 100


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.search(none, F.lit(True), 3).isEmpty()
    assert hard_negatives.mine(none, F.lit(True)).isEmpty()
