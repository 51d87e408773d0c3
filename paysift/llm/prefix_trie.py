"""The prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node is a sequence of turns with which at least one conversation starts.  A
model server or trainer that keeps the state of a shared opening computes it once
instead of once per conversation.

Conversations are numbered within shards of neighbouring ids.  A shard's index
holds, for every position and turn, a bitmap of the conversations with that
turn there.  Going down from the root, the bitmap of a node meets those of the
turns that come next; what they have in common are the children.  The nodes of all
shards are then added up by a 128-bit hash of their turns.  Figures over whole
subtrees need no step per level: every node belongs to the path of its smallest
conversation, and each path passes its sums on to the nodes above it.

Odd input: a null role or text counts as empty; a null turn comes first, and
equal turn numbers are ordered by a hash of role and text; rows without a
conv_id take no part; no rows give no nodes.  Only hashes of the turns are kept
together for one conversation, and one shard at a time is in memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.frames import join_counted, stored

SHARD_CONVERSATIONS = 1024
NO_ENDS = hashlib.sha256().hexdigest()

NODE = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("p1", pa.int64()), ("p2", pa.int64()), ("chars", pa.int64()), ("n_convs", pa.int64()),
                  ("ends", pa.list_(pa.int64()))])


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation and depth, hashes of the last turn (t1, t2) and of all turns so far (k1, k2)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), role, text).alias("t2"),
        F.length(text).cast("bigint").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("turn", "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("bigint"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    paths = placed.select("conv_id", "depth", "t1", "t2", "chars",
                          F.bit_xor(F.xxhash64("depth", "t1", "t2")).over(so_far).alias("k1"),
                          F.bit_xor(F.xxhash64("t2", "depth", "t1")).over(so_far).alias("k2"))
    ids = turns.select("conv_id")
    ids = ids.unionByName(conversations.select("conv_id")) if conversations is not None else ids
    zero = F.lit(0).cast("bigint")
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", *[zero.alias(c) for c in ("depth", "t1", "t2", "chars", "k1", "k2")])
    return paths.unionByName(roots)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole conversations of a stream sorted by conv_id and depth, some at a time."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        starts = np.flatnonzero(np.asarray(held["depth"]) == 0)
        # The last conversation may go on in the next batch.
        while len(starts) > SHARD_CONVERSATIONS:
            yield held.slice(0, starts[SHARD_CONVERSATIONS])
            held = held.slice(starts[SHARD_CONVERSATIONS])
            starts = starts[SHARD_CONVERSATIONS:] - starts[SHARD_CONVERSATIONS]
    if held is not None and len(held):
        yield held


def _nodes_of_shard(shard: pa.Table) -> pa.RecordBatch:
    depth = np.asarray(shard["depth"])
    turn = list(zip(depth.tolist(), shard["t1"].to_pylist(), shard["t2"].to_pylist()))
    starts = np.flatnonzero(depth == 0).tolist()
    ids = np.asarray(shard["conv_id"])[starts].tolist()
    index, ended = defaultdict(int), defaultdict(int)
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(depth)])):
        for row in range(start, end):
            index[turn[row]] |= 1 << i
        ended[end - start - 1] |= 1 << i

    rows, above, sizes, ends = [], [], [], []
    todo = [(0, (1 << len(starts)) - 1)]
    while todo:
        level, members = todo.pop()
        row = starts[_lowest(members)] + level
        done = members & ended[level]
        rows.append(row)
        above.append(row - (level > 0))
        sizes.append(members.bit_count())
        ends.append([ids[i] for i in _bits(done)])
        rest = members & ~done
        while rest:
            child = rest & index[turn[starts[_lowest(rest)] + level + 1]]
            todo.append((level + 1, child))
            rest &= ~child
    nodes, parents = shard.take(rows), shard.take(above)
    columns = [nodes["k1"], nodes["k2"], nodes["depth"], nodes["conv_id"], parents["k1"], parents["k2"], nodes["chars"]]
    return pa.RecordBatch.from_arrays(
        [c.combine_chunks() for c in columns] + [pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
        schema=NODE)


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        yield _nodes_of_shard(shard)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of a stream sorted by node and conv_id; long lists pass through piece by piece."""
    key, digest = None, None
    for batch in batches:
        out = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "ends"))):
            text = ",".join(map(str, ids)).encode()
            if node == key:
                digest.update(b"," + text)
                continue
            if key:
                out.append((*key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(text)
        yield _digest_rows(out)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["k1", "k2", "ends_sha256"])


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, named by its smallest conversation and its depth; the root has depth 0.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` may name further
    conv_ids, which have no turns.  ``parent_conv_id`` names the parent (null for the
    root), ``n_convs`` counts the conversations that start with the node, ``n_children``
    its children and ``n_leaves`` the childless nodes of its subtree.  ``saved_tokens`` adds
    up, over the subtree, the characters of each node's last text for every
    conversation but one.  ``ends_sha256`` is the digest of the ids, ascending and
    joined by commas, of the conversations that end at the node.
    """
    paths = stored(turn_paths(turns, conversations), "turn_paths")
    parts = stored(paths.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _shard_nodes, ", ".join(f"{f.name} {'array<bigint>' if f.name == 'ends' else 'bigint'}" for f in NODE)),
        "shard_nodes")
    merged = stored(parts.groupBy("k1", "k2", "depth").agg(
        F.min("conv_id").alias("node"), F.min("p1").alias("p1"), F.min("p2").alias("p2"),
        F.max("chars").alias("chars"), F.sum("n_convs").alias("n_convs")), "nodes")
    children = (merged.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(merged.drop("p1", "p2", "depth", "chars").join(children, ["k1", "k2"], "left")
                   .fillna(0, "n_children"), "counted_nodes")

    # Only conversations that name a node pass sums on.
    carriers = paths.join(nodes.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi")
    along = join_counted(carriers.select("conv_id", "depth", "chars", "k1", "k2"), nodes, ["k1", "k2"], "n_convs",
                         "conv_id")
    down = Window.partitionBy("conv_id").orderBy("depth")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = F.col("node") == F.col("conv_id")
    saved = F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    leaf = F.when(own & (F.col("n_children") == 0), 1).otherwise(0)
    sums = along.select("node", "depth", "n_convs", "n_children",
                        F.when(own, F.lag("node").over(down)).alias("parent"),
                        F.sum(leaf).over(below).alias("leaves"), F.sum(saved).over(below).alias("saved"))
    result = sums.groupBy("node", "depth").agg(
        F.max("parent").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.max("n_children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = (parts.where(F.size("ends") > 0).select("k1", "k2", "conv_id", F.col("ends"), F.col("ends")[0].alias("first"))
            .repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first")
            .mapInArrow(_digests, "k1 bigint, k2 bigint, ends_sha256 string"))
    named = ends.join(merged.select("k1", "k2", "node", "depth"), ["k1", "k2"]).drop("k1", "k2")
    return result.join(named, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
