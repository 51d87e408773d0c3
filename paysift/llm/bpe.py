"""Byte-level BPE: texts to token ids and back, for any vocabulary of ranks.

Texts are cut by the vocabulary's split pattern.  The distinct pieces that a
task has not met yet are merged together: pieces of similar length form one
padded numpy matrix, and in each round every row merges its leftmost pair of
minimum rank, found by looking up hashed pairs of ids, and closes the gap.
Pieces beyond ``LONG_PIECE`` bytes, for which rounds over a matrix would cost
the square of their length, take the same merges from a heap.

Odd input: a null text counts as empty and has no tokens; a text is never cut
short; repeated rows are encoded each for itself; an empty table gives an empty
result; other columns pass unchanged, except ``ids``, which is replaced.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONG_PIECE = 256
# Pieces remembered by a task; beyond it the memory starts anew.
CACHED_PIECES = 200_000
MATRIX_CELLS = 1 << 20
TEXTS_AT_ONCE = 500
NO_RANK = np.int64(1 << 40)


class Vocabulary:
    """Ranks of byte strings, and the pairs of ids that merge into another id."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        self.pairs = pairs
        self._fill_table(np.fromiter(pairs.keys(), np.int64), np.fromiter(pairs.values(), np.int64))
        self.cache: dict[str, tuple[int, ...]] = {}

    def _fill_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a key lies at its hash or in one of the next ``probes`` slots."""
        self.bits = int(len(keys) * 4).bit_length()
        size = 1 << self.bits
        self.slot_key, self.slot_rank = np.full(size, -1, np.int64), np.full(size, NO_RANK)
        at, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.slot_key[at] < 0
            self.slot_key[at[free]] = keys[free]
            placed = self.slot_key[at] == keys
            self.slot_rank[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & (size - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or ``NO_RANK``; an id of -1 merges with nothing."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left << 20 | right)
        at, out = self._slot(keys), np.full(keys.shape, NO_RANK)
        for _ in range(self.probes):
            hit = self.slot_key[at] == keys
            out[hit] = self.slot_rank[at[hit]]
            at = (at + 1) & (len(self.slot_key) - 1)
        return out

    def _merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[int, ...]]:
        width = max(map(len, pieces))
        ids = np.full((len(pieces), width), -1, np.int64)
        for row, piece in zip(ids, pieces):
            row[:len(piece)] = self.byte[np.frombuffer(piece, np.uint8)]
        live, now = np.arange(len(pieces)), ids
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        column = np.arange(width)
        while len(live) and width > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(now)), at]
            merging = best < NO_RANK
            live, now, ranks, at, best = (x[merging] for x in (live, now, ranks, at, best))
            row, source = np.arange(len(now)), column + (column > at[:, None])
            now = np.take_along_axis(now, np.minimum(source, width - 1), axis=1)
            now[:, -1] = -1
            now[row, at] = best
            # Only the pairs on either side of the merged one are new.
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 2), axis=1)
            ranks[:, -1] = NO_RANK
            ranks[row, at] = self.pair_ranks(best, now[row, at + 1])
            inner = at > 0
            row, at = row[inner], at[inner]
            ranks[row, at - 1] = self.pair_ranks(now[row, at - 1], best[inner])
            ids[live] = now
        for row in ids:
            yield tuple(row[row >= 0].tolist())

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        ids = self.byte[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                rank = self.pairs.get(ids[i] << 20 | ids[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return tuple(x for x in ids if x >= 0)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, in matrices of rows of similar length."""
        raw = sorted(((p.encode(), p) for p in pieces), key=lambda x: len(x[0]))
        short = [x for x in raw if len(x[0]) <= LONG_PIECE]
        i = 0
        while i < len(short):
            j, limit = i, max(8, 5 * len(short[i][0]) // 4)
            rows = max(1, MATRIX_CELLS // limit)
            while j < len(short) and j - i < rows and len(short[j][0]) <= limit:
                j += 1
            part = short[i:j]
            self.cache.update(zip((p for _, p in part), self._merge_rows([b for b, _ in part])))
            i = j
        for piece, text in raw[len(short):]:
            self.cache[text] = self._merge_long(piece)


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode_texts(vocabulary: Vocabulary, pattern: regex.Pattern, texts: list[str]) -> Iterator[list[int]]:
    """Ids of each text, in order; pieces of all the texts are learned at once."""
    pieces = [pattern.findall(text) for text in texts]
    new = set(chain.from_iterable(pieces)).difference(vocabulary.cache)
    if len(vocabulary.cache) + len(new) > CACHED_PIECES:
        vocabulary.cache.clear()
        new = set(chain.from_iterable(pieces))
    if new:
        vocabulary.learn(new)
    for found in pieces:
        yield list(chain.from_iterable(map(vocabulary.cache.__getitem__, found)))


def read_rank_file(path: str) -> bytes:
    """The rank file (one base64 token and its rank per line), read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of ``text``, without special tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = _vocabulary(shared.value), regex.compile(pattern)
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                texts = [x or "" for x in batch["text"].to_pylist()]
                ids = pa.array(encode_texts(vocabulary, split, texts), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("ids", ArrayType(IntegerType())))


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(vocabulary.token.__getitem__, ids))


def decode(rows: DataFrame, rank_file: bytes) -> DataFrame:
    """``rows`` with the column ``decoded``: the bytes that ``ids`` stand for; null ids: none."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)
    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            data = pa.array((decode_ids(vocabulary, x or []) for x in batch["ids"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("decoded", BinaryType()))


def digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document (doc_id, text) its number of tokens and digests of the ids and the decoded bytes.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            count, coded, decoded = [], [], []
            for ids in batch["ids"]:
                values = ids.values.to_numpy()
                count.append(len(values))
                coded.append(hashlib.sha256(values.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(decode_ids(vocabulary, values.tolist())).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(count, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(docs, rank_file).select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
