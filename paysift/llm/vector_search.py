"""Exact search for the vectors with the largest inner product.

Components become whole numbers, ``floor(256 * x)``, so scores are exact and do
not depend on the order of addition.  Queries are dealt into blocks and rows into
shards.  Every pair of a block and a shard is one tile: a matrix product, from
which only the ``k`` best rows of each query are kept.  The lists of the tiles
are then merged in a tree, a few shards at a time.  A task holds one tile,
whose size has a fixed bound, however many vectors there are.

Odd input: a vector that is null or holds a null, NaN or infinite component
takes no part, nor does a row without an id.  Of rows that share an id, the one
with the smallest vector counts.  Vectors of different lengths are compared as if
the shorter one ended in zeros.  Components beyond +-65536 count as that, which
keeps scores of up to 32,768 components within 64 bits.  No rows or no queries
give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.frames import stored
from paysift.session import target_partitions

SCALE = 256
LIMIT = 1 << 24
# A tile has about this many queries and rows at most, and few rows only where tasks would idle.
BLOCK_QUERIES, SHARD_ROWS, SMALL_SHARD_ROWS = 8192, 131_072, 2048
# Scores held at once, and lists merged at once.
STEP_SCORES, FAN_IN = 1 << 23, 16

BEST = "array<struct<minus_score: bigint, vec_id: bigint>>"


def whole_vectors(table: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` in whole numbers and ``others``, one row per id, without unusable rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * SCALE
        return F.floor(F.greatest(F.least(scaled, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))).cast("int")

    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = table.where(usable).select("vec_id", F.struct(F.transform("embedding", whole).alias("vector"), *others)
                                      .alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A list column as a matrix with zeros behind shorter lists, at least ``width`` wide."""
    lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=0)))
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def exact_pair(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices, equally wide, in the fastest type whose products of them are exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    kind = np.float32 if top < 2 ** 24 else np.float64 if top < 2 ** 53 else np.int64
    return a.astype(kind), b.astype(kind)


def best_lists(owner: np.ndarray, score: np.ndarray, vec_id: np.ndarray, n: int, k: int) -> pa.ListArray:
    """Per owner 0..n-1 its ``k`` highest scores in order, ties by smaller id."""
    order = np.lexsort((vec_id, -score, owner))
    owner, score, vec_id = owner[order], score[order], vec_id[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    keep = place < k
    sizes = np.bincount(owner[keep], minlength=n)
    pairs = pa.StructArray.from_arrays([pa.array(-score[keep]), pa.array(vec_id[keep])], ["minus_score", "vec_id"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pairs)


def _groups(q: np.ndarray, r: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``q`` and in ``r`` of each value that both hold."""
    q_order, r_order = np.argsort(q, kind="stable"), np.argsort(r, kind="stable")
    for value in np.intersect1d(q, r):
        yield tuple(order[np.searchsorted(side[order], value):np.searchsorted(side[order], value, "right")]
                    for side, order in ((q, q_order), (r, r_order)))


def _best_of_tile(k: int, within: str | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        q_id, r_id = (np.asarray(t["vec_id"], np.int64) for t in (queries, rows))
        q, r = exact_pair(matrix(queries["vector"]), matrix(rows["vector"]))
        whole = [(np.arange(len(q_id)), np.arange(len(r_id)))]
        found = [(np.zeros(0, np.int64),) * 3]
        for mine, theirs in _groups(*(np.asarray(t[within]) for t in (queries, rows))) if within else whole:
            ids, side = r_id[theirs], r[theirs].T
            step = max(1, STEP_SCORES // len(theirs))
            for part in (mine[i:i + step] for i in range(0, len(mine), step)):
                scores = q[part] @ side
                # One more than k, since the query's own row may be among them; ties at the edge all stay.
                low = max(0, len(ids) - k - 1)
                edge = np.partition(scores, low, axis=1)[:, low]
                at, row = np.nonzero(scores >= edge[:, None])
                other = q_id[part][at] != ids[row]
                at, row = at[other], row[other]
                found.append((part[at], scores[at, row].astype(np.int64), ids[row]))
        owner, score, vec_id = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": q_id, "part": np.full(len(q_id), rows["shard"][0].as_py()),
                         "best": best_lists(owner, score, vec_id, len(q_id), k)})
    return run


def in_tiles(queries: DataFrame, rows: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table],
             schema: str) -> tuple[DataFrame, int]:
    """``run`` on every pair of a block of queries and a shard of rows, and the number of shards.

    Both tables need one row per ``vec_id`` and should be stored, since they are counted first.
    """
    n_queries, n_rows = queries.count(), rows.count()
    blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))
    spread = min(target_partitions(rows.sparkSession) // blocks, math.ceil(n_rows / SMALL_SHARD_ROWS))
    shards = max(1, spread, math.ceil(n_rows / SHARD_ROWS))

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)

    def all_of(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias(name)

    def tile(some_queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        # A block or shard without rows comes without columns.
        return run(some_queries, some_rows) if len(some_queries) and len(some_rows) else pa.table({})

    left = queries.select("*", dealt("block", blocks), all_of("shard", shards)).groupBy("block", "shard")
    # New names of its own keep Spark from mixing up the columns when both sides come from one table.
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], dealt("shard", shards),
                        all_of("block", blocks)).groupBy("block", "shard")
    return left.cogroup(right).applyInArrow(tile, schema), shards


def merge_lists(lists: DataFrame, keys: list[str], shards: int, k: int) -> DataFrame:
    """One ``best`` list of ``k`` per key from those of all shards (``part``), merged in a tree."""
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        lists = lists.groupBy(*keys, F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged)
    return lists.drop("part")


def nearest(queries: DataFrame, rows: DataFrame, k: int, within: str | None = None) -> DataFrame:
    """Per query its ``k`` best other rows: query_id, rank from 1, vec_id and score.

    Both tables come from ``whole_vectors``.  Ties go to the smaller id.  With
    ``within``, only rows that agree with the query in that integer column count.
    """
    lists, shards = in_tiles(queries, rows, _best_of_tile(k, within), f"query_id bigint, part bigint, best {BEST}")
    return merge_lists(lists, ["query_id"], shards, k).select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id",
        (-F.col("col.minus_score")).alias("score"))


def search(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest other rows of every row that meets ``is_query``, a condition on vec_id."""
    rows = stored(whole_vectors(embeddings), "whole_vectors")
    return nearest(rows.where(is_query), rows, k)
