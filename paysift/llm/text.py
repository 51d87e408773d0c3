"""Words, lines and n-gram hashes of whole batches of texts as numpy arrays.

Texts travel in Arrow batches, whose strings lie one after another in a single
buffer.  The functions here work on that buffer, so a batch of a thousand
texts costs a handful of vector operations instead of a Python loop over
words.  A word is a run of bytes outside space, tab, newline, vertical tab,
form feed and carriage return; other white space is part of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
# Running sums of powers repeat for some patterned strings of a thousand bytes and more,
# so strings above this length are hashed one by one.
LONG_BYTES = 256

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A second table of byte values, for hashes of 128 bits in all.
_SECOND = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Texts:
    """A slice of texts: their UTF-8 bytes end to end, and where each one starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each (ascending) byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray, second: bool = False) -> np.ndarray:
        """64-bit hashes of the byte strings [start, end); ``second`` gives another, independent one."""
        out = span_hash(self.prefix_hash(_SECOND if second else _BYTE), start, end)
        for i in np.flatnonzero(end - start > LONG_BYTES):
            out[i] = xxhash.xxh3_64_intdigest(self.data[start[i]:end[i]].tobytes(), seed=int(second))
        return out

    def prefix_hash(self, values: np.ndarray = _BYTE) -> np.ndarray:
        """Running hash sums; see ``span_hash``."""
        up, _ = _TABLE.get(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[:len(self.data)], out=out[1:])
        return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte strings [start, end) of a few hundred bytes, equal for equal strings anywhere."""
    _, down = _TABLE.get(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` of the 64-bit values, rolled along: the cost does not depend on ``n``."""
    up, _ = _TABLE.get(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=prefix[1:])
    start = np.arange(max(0, len(values) - n + 1))
    return span_hash(prefix, start, start + n)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string column into ``Texts`` of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        j = min(j, n)
        yield Texts(i, raw[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j


@dataclass
class Spans:
    """Byte ranges [start, end) in a ``Texts``, with the number of the text holding each."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.owner, minlength=n_texts)


def words(texts: Texts) -> Spans:
    """All words, in order; none reaches over the end of its text."""
    solid = ~SPACE[texts.data]
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    cut = texts.offsets[:-1]
    before[cut[cut < len(solid)]] = False
    start = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[-1:] = False
    after[:-1] = solid[1:]
    last = texts.offsets[1:] - 1
    after[last[last >= 0]] = False
    end = np.flatnonzero(solid & ~after) + 1
    return Spans(start, end, texts.owner(start))


def lines(texts: Texts) -> Spans:
    """The pieces between newlines; a text without newlines, even an empty one, is one line."""
    breaks = np.flatnonzero(texts.data == 10)
    at = texts.owner(breaks)
    owner = np.concatenate([np.arange(len(texts)), at])
    start = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    end = np.append(start[1:] - 1, 0)
    last = np.append(owner[1:] != owner[:-1], True)
    end[last] = texts.offsets[1:]
    return Spans(start, end, owner)


def ngrams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of one text, and each run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
    return mix(out[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
