"""Documents linked by the Jaccard similarity of their word n-grams.

The join is exact.  Two sets of similarity ``t`` or more differ in at most
``(1 - t) / (1 + t)`` times the sum of their sizes, so when hashing deals all n-grams
into more segments than that, some segment holds equal parts of both sets:

- Sizes fall into bands, each with its own number of segments; a set is indexed
  in its own band and, as the smaller partner, in the next ones it can reach.
- Large sets are first dealt into slices of a few hundred n-grams.  Some slice has no
  more than its even share of the differences, so its segments alone suffice.
- Each band chooses how many segments are matched whole and how many with one
  element deleted, which tolerate a difference more and so allow fewer and
  larger segments.  The choice is the cheapest by signatures written and chance
  matches expected.
- Spare segments make up for empty parts, which are not indexed.

Copies are joined first.  Each set is then compared with one centre a round, and
only sets left in different groups with each other.  A common passage gives
many unlike texts a common signature.  Most such pairs are never made: each slice
has a bitmap with the parity of its elements in 256 buckets, and two slices
differ in at least as many elements as their bitmaps do in bits.  Every link that
decides a group is verified on the whole sets.

Odd input: a document with fewer words than ``n`` has its whole word sequence
as one element; without words (or text) its set is empty and it is linked with
nothing; rows that repeat a doc_id are further texts of that document; a null
doc_id stands alone; an empty table gives an empty result; other columns are
not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.frames import stored, with_keys
from paysift.llm.text import LOWER, Texts, mix, ngrams, slices, words

WORDS = 3
PERCENT = 90
CENTRE_ROUNDS = 3
PARITY = ("p0", "p1", "p2", "p3")
# Elements per slice at most, which 256 parity bits still tell apart, up to this many slices.
SLICE, MAX_SLICES = 400, 4096
# Bits of a signature that hold its slice.
PART = np.uint64(2 * MAX_SLICES - 1)


def _sets(texts: Texts, n: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per text its set of n-gram hashes, and the sets' names and sizes."""
    low = Texts(texts.first, LOWER[texts.data], texts.offsets)
    at = words(low)
    one = low.hashes(at.start, at.end)
    grams, first = ngrams(one, at.owner, n)
    edge = np.searchsorted(at.owner[first], np.arange(len(texts) + 1))
    word = np.searchsorted(at.owner, np.arange(len(texts) + 1))
    sets = []
    for i in range(len(texts)):
        found = np.unique(grams[edge[i]:edge[i + 1]])
        few = one[word[i]:word[i + 1]]
        if not len(found) and len(few):
            found = ngrams(few, np.zeros(len(few), np.int64), len(few))[0]
        sets.append(found)
    # Two sums over a set name it: equal sets have equal names.
    name = np.concatenate([mix(x).sum(keepdims=True) + mix(x.sum(keepdims=True)) for x in sets])
    return sets, name.view(np.int64), np.array([len(x) for x in sets], np.int64)


def _lists(parts: list[np.ndarray], values: pa.Array | None = None) -> pa.ListArray:
    """An Arrow column with one list for each of ``parts``, of ``values`` where these are given."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values or pa.array(np.concatenate(parts).view(np.int64)))


def _set_names(n: int):
    """Name and size of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                _, name, size = _sets(texts, n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(name), pa.array(size)],
                    ["doc_id", "node", "n_shingles"])
    return run


def _signature_rows(n: int, percent: int):
    """Each set with its index keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets, name, _ = _sets(texts, n)
                keys = [signatures(x, percent) if len(x) else x for x in sets]
                yield pa.RecordBatch.from_arrays([pa.array(name), _lists(keys)], ["node", "signatures"])
    return run


def _whole_sets(n: int, percent: int):
    """The sets themselves, with the bitmaps of their slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets, name, size = _sets(texts, n)
                marks = [parities(x, percent) for x in sets]
                table = np.concatenate(marks)
                fields = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(table[:, i])) for i in range(6)], ["part", "slices", *PARITY])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(name), pa.array(size), _lists(sets),
                     _lists(marks, fields)], ["doc_id", "node", "n_shingles", "shingles", "marks"])
    return run


def band_of(size: int, percent: int) -> int:
    """Band of a set size; each band is about as wide as two linked sets may differ."""
    return int(math.log(size) / -math.log(percent / 100) + 1e-9)


def bands(size: int, percent: int) -> range:
    """Bands in which a set is indexed: its own, and those of larger sets that it may be linked with."""
    return range(band_of(size, percent), band_of(max(size, size * 100 // percent), percent) + 1)


@lru_cache(maxsize=4096)
def layout(band: int, percent: int) -> tuple[int, int, int, int]:
    """Slices of a band; per slice, whole segments, segments with deletions, and how many matches are certain."""
    top = math.ceil((percent / 100) ** -(band + 1)) + 1
    parts = min(MAX_SLICES, 1 << max(0, math.ceil(math.log2(top / SLICE))))
    differences = 2 * top * (100 - percent) // (100 + percent) // parts
    # The smallest sets of the band leave the most segments empty.
    least = top / parts * (percent / 100) ** 2

    def enough(spare: int) -> bool:
        need = differences + 1 + spare
        empty = need * math.exp(-least / need)
        return spare >= empty + 3 * math.sqrt(empty)

    spare = 0 if differences < 3 else next(filter(enough, range(1, differences)), 2)
    need, best = differences + 1 + spare, None
    for deleting in range(need // 2 + 1):
        whole = need - 2 * deleting
        share = top / parts * percent / 100 / (whole + deleting)
        written = whole + deleting * (1 + share)
        by_chance = (whole * 2.0 ** -share + deleting * (1 + share) * 2.0 ** (1 - share)) * 10
        if best is None or written + by_chance < best[0]:
            best = (written + by_chance, whole, deleting)
    return parts, best[1], best[2], spare + 1


def _slice_of(shingles: np.ndarray, parts: int) -> np.ndarray:
    return (shingles >> np.uint64(40) & np.uint64(parts - 1)).astype(np.int64)


def parities(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Rows of a slice's number, the number of slices, and 256 parity bits, for each way to slice the set."""
    shingles = shingles.view(np.uint64)
    ways = {layout(band, percent)[0] for band in bands(len(shingles), percent)} if len(shingles) else ()
    out = [np.zeros((0, 6), np.int64)]
    for parts in sorted(ways):
        place = _slice_of(shingles, parts) * 256 + (shingles >> np.uint64(56)).astype(np.int64)
        odd = (np.bincount(place, minlength=parts * 256) & 1).astype(np.uint8)
        bits = np.packbits(odd.reshape(parts, 256), axis=1).view(np.int64)
        out.append(np.column_stack([parts + np.arange(parts), np.full(parts, parts), bits]))
    return np.concatenate(out)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one set: any two linked sets have one in common.

    The low bits of a key hold the number of its slice, counted from the number of slices.
    """
    shingles, out = shingles.view(np.uint64), []
    for band in bands(len(shingles), percent):
        parts, whole, deleting, certain = layout(band, percent)
        each = whole + deleting
        salt = mix(np.array([band + 1], np.uint64))[0]
        spread = mix(shingles ^ salt)
        segment = _slice_of(shingles, parts) * each + ((spread >> np.uint64(32)) % np.uint64(each)).astype(np.int64)
        # The sum of spread hashes names a part of the set, and can lose one element again.
        number = np.arange(parts * each)
        count = np.bincount(segment, minlength=len(number))
        total = np.zeros(len(number), np.uint64)
        np.add.at(total, segment, mix(spread))
        place = mix(number.astype(np.uint64) ^ mix(np.array([salt], np.uint64))[0])
        deletes = number % each >= whole
        weak = np.where(deletes, 2 * (count <= 1), count == 0).reshape(parts, each).sum(axis=1)
        # Too many empty parts for the spare segments of a slice: then these are indexed too.
        bare = np.repeat(weak >= certain, each)
        part = (parts + number // each).astype(np.uint64)
        use = (count > 0) | bare
        out.append((mix(total + place) & ~PART | part)[use])
        shrink = deletes[segment] & ((count[segment] > 1) | bare[segment])
        out.append((mix(total[segment] - mix(spread) + place[segment]) & ~PART | part[segment])[shrink])
    return np.unique(np.concatenate(out))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """False only for sets that are not linked, or whose differences are fewer than average in another slice.

    Both are structs of n_shingles, the number of slices, and the parity bits of the same slice.
    """
    apart = sum((F.bit_count(a[p].bitwiseXOR(b[p])) for p in PARITY), F.lit(0))
    return ((100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"]))
            & (apart * a["slices"] * (100 + percent) <= (100 - percent) * (a["n_shingles"] + b["n_shingles"])))


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch["shingles"], batch["other"])):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                same = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * same >= percent * (len(a) + len(b) - same)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), "shingles", F.col("n_shingles").alias("n_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"), F.col("n_shingles").alias("n_b"))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return (pairs.join(left, "a").join(right, "b").where(sizes).select("a", "b", "shingles", "other")
            .mapInArrow(_linked(percent), "a bigint, b bigint"))


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (node, grp) after joining those that ``links`` connect; grp is the smallest node."""
    near = groups.withColumnRenamed("node", "a").withColumnRenamed("grp", "x")
    far = groups.withColumnRenamed("node", "b").withColumnRenamed("grp", "y")
    edges = stored(links.join(near, "a").join(far, "b").where("x <> y").select(
        F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct(), "edges")
    if edges.isEmpty():
        return groups
    names = None
    # Each round links every node to the smallest neighbour, and the neighbours to it.
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("low")).select("x", F.least("x", "low").alias("low"))
        hops = both.join(least, "x")
        after = stored(hops.select(F.col("y").alias("x"), F.col("low").alias("y"))
                       .unionByName(least.select("x", F.col("low").alias("y")))
                       .where("x <> y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
                       .distinct(), "edges")
        tops = after.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        chained = after.join(after.select(F.col("y").alias("x")).distinct(), "x", "left_semi")
        if tops.where("n > 1").isEmpty() and chained.isEmpty():
            names = after
            break
        edges = after
    moved = groups.join(names.withColumnRenamed("x", "grp").withColumnRenamed("y", "to"), "grp", "left")
    return stored(moved.select("node", F.coalesce("to", "grp").alias("grp")), "groups")


def link_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document its set size and the smallest doc_id that links lead to.

    Documents are linked when 100 * shared n-grams >= ``percent`` * all their n-grams.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, node bigint, n_shingles bigint"
    texts = docs.select("doc_id", "text")
    members = stored(texts.mapInArrow(_set_names(n), columns), "set_names")
    # Equal sets are one node, known by its smallest document.
    full = members.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(full.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes")
    firsts = nodes.select("node", F.col("first_id").alias("doc_id"))
    # Signatures take more room than the texts: they are made for one document of each node, and moved only once.
    index = (with_keys(texts, firsts.select("doc_id"), "doc_id")
             .mapInArrow(_signature_rows(n, percent), "node bigint, signatures array<bigint>")
             .select("node", F.explode("signatures").alias("signature")))
    alike = Window.partitionBy("signature")
    index = stored(index.select("node", "signature", F.min("node").over(alike).alias("low"), F.max("node").over(alike).alias("high"))
                   .where("low <> high").select("node", "signature").distinct(), "shared_signatures")
    # Whole sets are needed only where signatures meet.
    met = stored(firsts.join(index.select("node").distinct(), "node", "left_semi"), "met")
    fields = ", ".join(f"{x}: bigint" for x in ("part", "slices", *PARITY))
    sets = stored(with_keys(texts, met.select("doc_id"), "doc_id")
                  .mapInArrow(_whole_sets(n, percent), f"{columns}, shingles array<bigint>, marks array<struct<{fields}>>")
                  .join(met.select("node"), "node", "left_semi").dropDuplicates(["node"])
                  .select("node", "n_shingles", "shingles", "marks"), "node_sets")
    groups = sets.select("node", F.col("node").alias("grp"))
    mark = F.struct("n_shingles", "m.slices", *(f"m.{p}" for p in PARITY)).alias("mark")
    marks = (sets.select("node", "n_shingles", F.explode("marks").alias("m"))
             .select("node", F.col("m.part").alias("part"), mark))
    part = F.col("signature").bitwiseAND(F.lit(int(PART)))
    index = stored(index.withColumn("part", part).join(marks, ["node", "part"]).drop("part"), "marked_signatures")

    for turn in range(CENTRE_ROUNDS):
        # The same few sets become centres of all signatures of a group of near copies.
        order = F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), "node", "grp", "mark")
        placed = index.join(groups, "node")
        centre = placed.groupBy("signature").agg(F.min(order).alias("c"), F.min("grp").alias("low"),
                                                 F.max("grp").alias("high")).where("low <> high")
        # Each set meets one centre a round, so pairs grow with the sets and not with their groups.
        pairs = stored(placed.join(centre, "signature").where("grp <> c.grp")
                       .where(_may_link(F.col("mark"), F.col("c.mark"), percent)).groupBy("node").agg(F.min("c").alias("c"))
                       .select(F.col("node").alias("a"), F.col("c.node").alias("b")), "pairs")
        if pairs.isEmpty():
            break
        groups = _merge(groups, _verified(pairs, sets, percent))

    # What is still apart is compared pair by pair.
    placed = index.join(groups, "node")
    apart = placed.groupBy("signature").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high")
    left = placed.join(apart.select("signature"), "signature")
    right = left.select("signature", F.col("node").alias("b"), F.col("grp").alias("other"), F.col("mark").alias("other_mark"))
    near = (F.col("grp") < F.col("other")) & _may_link(F.col("mark"), F.col("other_mark"), percent)
    pairs = stored(left.join(right, "signature").where(near)
                   .select(F.col("node").alias("a"), "b").distinct(), "pairs_apart")
    groups = _merge(groups, _verified(pairs, sets, percent))

    placed = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("grp", "node").alias("grp"))
    lowest = placed.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    named = placed.join(lowest, "grp").select("node", "component_id")
    # Empty sets share a name, but link nothing.
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return members.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
