"""Removal of byte strings that occur more than once anywhere in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere
else goes.  Equal strings are found as in a suffix array built by bucket
refinement, but only as deep as ``LENGTH`` and without ever moving a suffix:

1. Each string belongs to the bucket of the smallest hash among its grams of
   ``GRAM`` bytes.  Equal strings choose the same gram at the same offset, and
   neighbouring strings mostly share one, so a whole run of strings is one row.
   Buckets with a single run are finished: none of its strings repeats.
2. Buckets whose runs are all equal are finished too: all of it repeats.
3. The others are refined by what follows and precedes the gram.  Equal runs
   repeat; a distinct run is cut, once for all its copies, into blocks of
   ``BLOCK`` neighbouring strings, whose bucket is what these have in common.
4. Only blocks that share a bucket and still differ are refined to strings, by
   the few bytes before and after the common part.

Texts are UTF-8 bytes and strings never reach over a text's end.  Odd input: a
null text counts as empty; repeated rows are copies of each other, so all of
their strings repeat; an empty table gives an empty result; other columns pass
unchanged inside ``row``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from paysift.llm.frames import join_counted, stored
from paysift.llm.text import Texts, slices, span_hash

LENGTH = 200
GRAM = 64
# Strings per block; the bytes on either side of their common part fit into a long.
BLOCK = 8
POSITION_BITS = 27


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def string_runs(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest gram: its position, the first and last string's start."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none, none, none
    starts = np.arange(len(texts.data) - gram + 1)
    hashes = span_hash(texts.prefix_hash(), starts, starts + gram)
    low = np.uint64((1 << POSITION_BITS) - 1)
    # Ties go to the leftmost gram, since positions fill the low bits.
    at = (_smallest(hashes & ~low | starts.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
    start = np.arange(len(at))
    # Strings that would reach into the next text don't exist.
    inside = np.zeros(len(at) + 1, np.int64)
    for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
        if b - a >= length:
            inside[a] += 1
            inside[b - length + 1] -= 1
    start = start[np.cumsum(inside[:-1]) > 0]
    if not len(start):
        return none, none, none
    at = at[start]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    return at[new], start[new], start[np.append(new[1:], len(start)) - 1]


def _run_rows(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                at, first, last = string_runs(texts, length, gram)
                prefix, owner = texts.prefix_hash(), texts.owner(first)
                row, base = pa.array(owner + texts.first), texts.offsets[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hash(prefix, at, at + gram).view(np.int64)),
                     pa.array(span_hash(prefix, first, last + length).view(np.int64)),
                     batch["doc_id"].take(row), batch["text_key"].take(row),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
                    ["gram", "run", "doc_id", "text_key", "first", "last"])
    return run


def _packed(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The ``BLOCK - 1`` bytes from each start as one number, the first byte lowest."""
    return sum(data[start + k].astype(np.int64) << (8 * k) for k in range(BLOCK - 1))


def _block_rows(length: int, gram: int):
    """Blocks of the runs listed with each text, aligned to the run's gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(whole.num_rows):
                batch = whole.slice(i, 1)
                listed = batch["runs"].flatten()
                wanted, copies = (pc.struct_field(listed, x).to_numpy() for x in ("first", "copies"))
                order = np.argsort(wanted)
                texts = next(slices(batch["text"], 1 << 40))
                at, first, last = string_runs(texts, length, gram)
                mine = np.searchsorted(first, wanted[order])
                at, first, last = at[mine], first[mine], last[mine]
                low = (first - at) // BLOCK
                size = (last - at) // BLOCK - low + 1
                number = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)
                at, first, last = (np.repeat(x, size) for x in (at, first, last))
                start = at + BLOCK * number
                prefix = texts.prefix_hash()
                # A block may begin before its text or end after it; those strings are not in the run.
                padded = np.pad(texts.data, BLOCK)
                zeros = pa.array(np.zeros(len(start), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hash(prefix, at, at + gram).view(np.int64)),
                     pa.array(span_hash(prefix, start + BLOCK - 1, start + length).view(np.int64)),
                     pa.array(_packed(padded, start + BLOCK)), pa.array(_packed(padded, start + length + BLOCK)),
                     pa.array(np.maximum(first - start, 0).astype(np.int32)),
                     pa.array(np.minimum(last - start, BLOCK - 1).astype(np.int32)),
                     batch["doc_id"].take(zeros), batch["text_key"].take(zeros),
                     pa.array(start.astype(np.int32)), pa.array(np.repeat(copies[order], size))],
                    ["gram", "core", "before", "after", "low", "high", "doc_id", "text_key", "start", "copies"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, found in zip(pc.struct_field(batch["row"], "text"), batch["found"]):
                data = (text.as_py() or "").encode()
                parts, end, gone, n = [], 0, 0, 0
                for at in sorted((x["first"], x["last"]) for x in found.as_py() or ()):
                    if n == 0 or at[0] > end:
                        parts.append(data[end:at[0]])
                        end, n = at[0], n + 1
                    gone += max(0, at[1] + length - end)
                    end = max(end, at[1] + length)
                kept.append(b"".join([*parts, data[end:]]))
                removed.append(gone)
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())], ["row", "kept", "n_removed", "n_spans"])
    return run


def _repeated_in_blocks(blocks: DataFrame) -> DataFrame:
    """Strings of runs without a copy that occur in some other run, as (doc_id, text_key, first, last)."""
    edge = F.xxhash64("before", "after", "low", "high")
    cores = stored(blocks.groupBy("gram", "core").agg(
        F.count(F.lit(1)).alias("n"), (F.min(edge) != F.max(edge)).alias("differ")).where("n > 1"), "shared_cores")
    shared = stored(join_counted(blocks, cores, ["gram", "core"], "n", "doc_id").drop("n"), "shared_blocks")
    equal = shared.where("not differ and copies = 1").select(
        "doc_id", "text_key", (F.col("start") + F.col("low")).alias("first"),
        (F.col("start") + F.col("high")).alias("last"))
    # String k of a block lacks the first k bytes before the common part and has k bytes after it.
    strings = (shared.where("differ").withColumn("k", F.explode(F.sequence("low", "high")))
               .withColumn("before", F.expr("shiftrightunsigned(before, 8 * k)"))
               .withColumn("after", F.expr("after & (shiftleft(1L, 8 * k) - 1)")))
    name = ["gram", "core", "k", "before", "after"]
    again = stored(strings.groupBy(*name).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_strings")
    first = (F.col("start") + F.col("k")).alias("first")
    single = (join_counted(strings.where("copies = 1"), again, name, "n", "doc_id")
              .select("doc_id", "text_key", first, first.alias("last")))
    return equal.unionByName(single)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its remaining bytes and what was removed.

    ``n_removed`` counts bytes and ``n_spans`` the maximal removed stretches.
    """
    text_key = F.xxhash64("text").alias("text_key")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", text_key)
    # Cheaper to compute twice than to store: most runs are alone with their gram.
    runs = texts.mapInArrow(_run_rows(length, gram),
                            f"gram bigint, run bigint, doc_id {kind}, text_key bigint, first int, last int")
    grams = stored(runs.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), (F.min("run") != F.max("run")).alias("mixed")).where("n > 1"), "shared_grams")
    met = stored(join_counted(runs, grams, ["gram"], "n", "doc_id").drop("n"), "shared_runs")
    mixed = met.where("mixed").drop("mixed")
    # Buckets of equal runs, each with one place where its bytes can be read.
    buckets = stored(mixed.groupBy("gram", "run").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "first")).alias("place")), "buckets")
    open_grams = stored(buckets.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n_buckets"), F.min("copies").alias("fewest")).where("fewest = 1"), "open_grams")
    places = (join_counted(buckets, open_grams, ["gram"], "n_buckets", "run")
              .select(F.col("place.doc_id").alias("at_id"), F.col("place.text_key").alias("at_key"),
                      F.struct("place.first", "copies").alias("run"))
              .groupBy("at_id", "at_key").agg(F.collect_list("run").alias("runs")))
    here = F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_key") == F.col("at_key"))
    # A repeated row gives its blocks twice, which is harmless: all of its runs have copies.
    blocks = stored(texts.join(places, here).select("doc_id", "text_key", "text", "runs").mapInArrow(
        _block_rows(length, gram), "gram bigint, core bigint, before bigint, after bigint, low int, high int, "
                                   f"doc_id {kind}, text_key bigint, start int, copies bigint"), "blocks")
    equal = join_counted(mixed, buckets.where("copies > 1").drop("place"), ["gram", "run"], "copies", "doc_id")
    spans = ["doc_id", "text_key", "first", "last"]
    found = (met.where("not mixed").select(*spans).unionByName(equal.select(*spans))
             .unionByName(_repeated_in_blocks(blocks))
             .groupBy(F.col("doc_id").alias("at_id"), F.col("text_key").alias("at_key"))
             .agg(F.collect_set(F.struct("first", "last")).alias("found")))
    rows = docs.select("doc_id", text_key, F.struct(*docs.columns).alias("row"))
    joined = rows.join(found, here, "left").select("row", "found")
    schema = joined.select("row").schema.add("kept", BinaryType())
    return joined.mapInArrow(_cut(length), schema.add("n_removed", LongType()).add("n_spans", LongType()))
