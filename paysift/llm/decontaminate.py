"""Finding benchmark texts inside documents by greedy string tiling.

Documents and benchmark items that share a run of ``MIN_TILE`` words are
compared by tiling: the longest common run that overlaps no earlier tile is
marked, again and again, until only shorter ones are left.  Runs are compared
by rolling hashes, so each comparison costs a look at two numbers.  Because
tiles may lie in any order, reordered passages are found too.  A document is
contaminated when tiles cover at least ``min_coverage`` of some item's words.

The benchmark is a query set: blocks of at most ``BLOCK_WORDS`` words are sent
to all tasks, and every document is held against every block.

Words are runs of bytes outside white space, with A-Z lower-cased.  Odd input:
null or empty texts match nothing; items shorter than ``MIN_TILE`` words match
as a whole; repeated rows and items are compared each for itself; an empty
benchmark leaves all documents clean; other columns pass unchanged in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.text import LOWER, Texts, ngrams, run_hashes, slices, words

MIN_TILE = 5
MIN_COVERAGE = 0.5
BLOCK_WORDS = 2_000_000


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    low = Texts(texts.first, LOWER[texts.data], texts.offsets)
    at = words(low)
    return low.hashes(at.start, at.end), at.owner


def _runs(text: np.ndarray, n: int) -> np.ndarray:
    return ngrams(text, np.zeros(len(text), np.int64), n)[0]


def _common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray,
            n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in ``a`` of unmarked runs of ``n`` words that ``b`` also has unmarked, and one in ``b``."""
    def open_runs(free: np.ndarray) -> np.ndarray:
        taken = np.concatenate([[0], np.cumsum(~free)])
        return taken[n:] == taken[:-n]

    if min(len(a), len(b)) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at_b = np.flatnonzero(open_runs(free_b))
    at_a = np.flatnonzero(open_runs(free_a))
    if not len(at_a) or not len(at_b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, first = np.unique(run_hashes(b, n)[at_b], return_index=True)
    wanted = run_hashes(a, n)[at_a]
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[found] == wanted
    return at_a[hit], at_b[first[found[hit]]]


def tiled_words(item: np.ndarray, doc: np.ndarray, min_tile: int = MIN_TILE) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``doc``."""
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    high = min(len(item), len(doc))
    while high >= min_tile:
        # The longest common unmarked run: shorter runs exist wherever longer ones do.
        low, length = min_tile - 1, high
        while low < length:
            middle = (low + length + 1) // 2
            if len(_common(item, doc, free_item, free_doc, middle)[0]):
                low = middle
            else:
                length = middle - 1
        if low < min_tile:
            break
        for i, j in zip(*_common(item, doc, free_item, free_doc, low)):
            if free_item[i:i + low].all() and free_doc[j:j + low].all():
                free_item[i:i + low] = free_doc[j:j + low] = False
        high = low
    return int((~free_item).sum())


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and word hashes, in blocks; one item's text is the least that a block holds."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    ids, hashes, size = [], [], 0
    for row in items.toLocalIterator():
        found = _word_hashes(next(slices(pa.array([row.text]))))[0]
        if not len(found):
            continue
        ids.append(row.item_id)
        hashes.append(found)
        size += len(found)
        if size >= block_words:
            yield ids, hashes
            ids, hashes, size = [], [], 0
    if ids:
        yield ids, hashes


def _search(ids: list, items: list[np.ndarray], min_coverage: float):
    """A function that adds to each document's matches those of one block of items."""
    seeds = [_runs(x, min(MIN_TILE, len(x))) for x in items]
    owner = np.repeat(np.arange(len(items)), [len(x) for x in seeds])
    keys = np.concatenate(seeds)
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    sizes = sorted({min(MIN_TILE, len(x)) for x in items})

    def find(doc: np.ndarray, hit_keys: np.ndarray) -> list[dict]:
        low, high = np.searchsorted(keys, hit_keys, "left"), np.searchsorted(keys, hit_keys, "right")
        found = np.unique(np.concatenate([owner[a:b] for a, b in zip(low, high)]))
        out = []
        for i in found.tolist():
            share = tiled_words(items[i], doc, min(MIN_TILE, len(items[i]))) / len(items[i])
            if share >= min_coverage:
                out.append({"item_id": ids[i], "coverage": share})
        return out

    def run(texts: Texts) -> Iterator[list[dict]]:
        hashes, holder = _word_hashes(texts)
        at, hits = [], []
        for n in sizes:
            grams, first = ngrams(hashes, holder, n)
            hit = keys[np.minimum(np.searchsorted(keys, grams), len(keys) - 1)] == grams
            at.append(holder[first[hit]])
            hits.append(grams[hit])
        at, hits = np.concatenate(at), np.concatenate(hits)
        edges = np.searchsorted(holder, np.arange(len(texts) + 1))
        for k in range(len(texts)):
            mine = np.unique(hits[at == k]) if len(at) else hits
            yield find(hashes[edges[k]:edges[k + 1]], mine) if len(mine) else []

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``matches``: the items it contains and their coverage."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    matches = f"array<struct<item_id:{kind},coverage:double>>"
    out = docs.select(F.struct(*docs.columns).alias("row"), F.array().cast(matches).alias("matches"))
    schema = out.schema
    for ids, items in _blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast((ids, items))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = _search(*shared.value, min_coverage)
            for batch in batches:
                found = (x for texts in slices(pc.struct_field(batch["row"], "text")) for x in search(texts))
                both = [a + b for a, b in zip(batch["matches"].to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(both, batch["matches"].type)], ["row", "matches"])

        out = out.mapInArrow(run, schema)
    return out
