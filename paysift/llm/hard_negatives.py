"""Hard negatives: rows of another label that score close below an anchor's own positives.

An anchor's positives are its nearest rows of the same label.  A row of another
label is a hard negative of a positive when its score lies in a window below
that of the positive: close enough to be mistaken, too far to be a true match.

Every row stores its angles to a few reference directions.  By the triangle
inequality these bound the angle between an anchor and a row, so the cosine, and
with both norms the score.  Rows lie in small groups of similar angles; a group
is scored only if its bounds, widened by more than any rounding error,
overlap a window of the anchor.  Scores themselves are exact whole numbers.

Odd input is treated as in ``vector_search``; rows without a label take no part
either.  An anchor without positives, or a positive without rows in its window,
gives no rows.  A positive with a negative score has an empty window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.frames import stored
from paysift.llm.vector_search import (BEST, best_lists, exact_pair, in_tiles, matrix, merge_lists, nearest,
                                       whole_vectors)

POSITIVES, NEGATIVES = 5, 3
# A negative's score, in percent of the positive's.
LOWEST, HIGHEST = 50, 95
DIRECTIONS = 8
GROUP_ROWS, ANCHORS_AT_ONCE = 128, 64
# Far above the error of angles kept in 32 bits.
ANGLE_ERROR = 1e-5


def _with_angles(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(pa.chunked_array([batch["vector"]]), directions.shape[1]).astype(np.float64)
            norm = np.sqrt((rows ** 2).sum(axis=1))
            unit = rows / np.maximum(norm, 1)[:, None]
            angles = np.arccos(np.clip(unit[:, :directions.shape[1]] @ directions.T, -1, 1)).astype(np.float32)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(directions)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norm), pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))],
                [*batch.schema.names, "norm", "angles"])
    return run


def _reference_directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors along a few rows, picked by a hash of their id."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("vector").collect()
    width = max((len(r.vector) for r in picked), default=0)
    out = np.zeros((DIRECTIONS, max(1, width)))
    out[:, 0] = 1
    for i, r in enumerate(picked):
        norm = np.linalg.norm(r.vector) if r.vector else 0
        if norm:
            out[i, :] = 0
            out[i, :len(r.vector)] = np.array(r.vector) / norm
    return out


def score_bounds(angles: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor and group, bounds of the score of any row in the group.

    ``angles`` and ``norm`` belong to the anchors, ``low``, ``high``, ``least`` and
    ``most`` are the extremes of the groups' angles and norms.
    """
    a = angles[:, None, :].astype(np.float64)
    nearest_angle = np.maximum(a - high, low - a).max(axis=2) - ANGLE_ERROR
    widest_angle = np.minimum(a + high, 2 * np.pi - a - low).min(axis=2) + ANGLE_ERROR
    top, bottom = np.cos(np.clip(nearest_angle, 0, np.pi)), np.cos(np.clip(widest_angle, 0, np.pi))
    upper = top * np.where(top >= 0, most, least) * norm[:, None]
    lower = bottom * np.where(bottom >= 0, least, most) * norm[:, None]
    slack = 1 + 1e-9 * norm[:, None] * most
    return lower - slack, upper + slack


def _negatives_of_tile(k: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        scores = pa.concat_arrays(anchors["positive_scores"].chunks)
        first, positive = scores.offsets.to_numpy(), scores.flatten().to_numpy()
        first = first - first[0]
        floor, ceiling = -(-lowest * positive // 100), highest * positive // 100
        angles = matrix(rows["angles"])
        near = angles.argmin(axis=1)
        # Groups of rows beside the same direction, at about the same angle from it.
        order = np.lexsort((angles[np.arange(len(near)), near], near))
        angles, norm = angles[order], np.asarray(rows["norm"])[order]
        ids, labels = np.asarray(rows["vec_id"])[order], np.asarray(rows["label"])[order]
        a, r = exact_pair(matrix(anchors["vector"]), matrix(rows["vector"])[order])
        cut, group = np.arange(0, len(ids), GROUP_ROWS), np.arange(len(ids)) // GROUP_ROWS
        extremes = [f.reduceat(x, cut, axis=0) for x in (angles, norm) for f in (np.minimum, np.maximum)]

        own, a_angles, a_norm = np.asarray(anchors["label"]), matrix(anchors["angles"]), np.asarray(anchors["norm"])
        alike = np.lexsort((a_angles.min(axis=1), a_angles.argmin(axis=1)))
        found = [(np.zeros(0, np.int64),) * 3]
        for part in (alike[i:i + ANCHORS_AT_ONCE] for i in range(0, len(alike), ANCHORS_AT_ONCE)):
            lower, upper = score_bounds(a_angles[part], a_norm[part], *extremes)
            meets = np.zeros(len(cut), bool)
            for i, x in enumerate(part):
                for low, high in zip(floor[first[x]:first[x + 1]], ceiling[first[x]:first[x + 1]]):
                    meets |= (low <= high) & (lower[i] <= high) & (upper[i] >= low)
            use = np.flatnonzero(meets[group])
            for x, score in zip(part, a[part] @ r[use].T):
                found.extend(_in_windows(score, ids[use], labels[use] != own[x], floor, ceiling,
                                         range(first[x], first[x + 1]), k))
        owner, score, vec_id = (np.concatenate(x) for x in zip(*found))
        anchor = np.repeat(np.asarray(anchors["vec_id"]), np.diff(first))
        return pa.table({"anchor_id": anchor, "place": np.arange(len(anchor)) - np.repeat(first[:-1], np.diff(first)),
                         "part": np.full(len(anchor), rows["shard"][0].as_py()),
                         "best": best_lists(owner, score, vec_id, len(anchor), k)})
    return run


def _in_windows(score: np.ndarray, ids: np.ndarray, other: np.ndarray, floor: np.ndarray, ceiling: np.ndarray,
                windows: range, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of each window as (window, score, id)."""
    span = slice(windows.start, windows.stop)
    hit = np.flatnonzero((score >= floor[span].min()) & (score <= ceiling[span].max()) & other)
    value = score[hit].astype(np.int64)
    order = np.lexsort((ids[hit], -value))
    value, hit = value[order], hit[order]
    for w in windows:
        start, end = np.searchsorted(-value, [-ceiling[w], -floor[w] + 1])
        take = slice(start, min(end, start + k))
        if take.start < take.stop:
            yield np.full(take.stop - take.start, w), value[take], ids[hit[take]]


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """The best ``negatives`` of each positive of every row that meets ``is_anchor``.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score, where ``lowest`` % of the positive's score <= the negative's
    <= ``highest`` % of it.
    """
    plain = stored(whole_vectors(embeddings.where(F.col("label").isNotNull()), "label"), "labelled_vectors")
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in plain.schema)}, norm double, angles array<float>"
    rows = stored(plain.mapInArrow(_with_angles(_reference_directions(plain)), schema), "vector_angles")
    near = stored(nearest(plain.where(is_anchor), plain, positives, within="label"), "positives")
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    windows = near.groupBy(F.col("query_id").alias("vec_id")).agg(scores.alias("positive_scores"))
    anchors = stored(rows.join(windows, "vec_id"), "anchors")
    lists, shards = in_tiles(anchors, rows, _negatives_of_tile(negatives, lowest, highest),
                             f"anchor_id bigint, place bigint, part bigint, best {BEST}")
    best = merge_lists(lists, ["anchor_id", "place"], shards, negatives)
    named = near.select(F.col("query_id").alias("anchor_id"), (F.col("rank") - 1).cast("bigint").alias("place"),
                        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (named.join(best, ["anchor_id", "place"]).select("*", F.posexplode("best"))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("col.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("col.minus_score")).alias("negative_score")))
