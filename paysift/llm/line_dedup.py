"""Removal of lines that many documents share, such as menus and legal notices.

Every line is normalised (white space stripped at both ends, A-Z lower-cased)
and hashed to 128 bits.  Lines long enough to matter are counted by hash, one
count per document, with partial sums before the shuffle.  A line found in at
least ``min_docs`` documents stays only in the document with the largest id;
everywhere else all its copies go, and the remaining lines are put together
again in their order.

Odd input: a null or empty text is one empty line; rows that repeat a doc_id
count as further documents and are treated alike; a null doc_id is an id of its
own below all others; an empty table gives an empty result.  Other columns of
the input pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from paysift.llm.frames import join_counted, stored
from paysift.llm.text import LOWER, lines, slices, words

MIN_CHARS = 20
MIN_DOCS = 3


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                at, word = lines(texts), words(texts)
                texts.data = LOWER[texts.data]
                # A line without its outer white space runs from its first word to its last.
                line = np.searchsorted(at.start, word.start, "right") - 1
                # Empty lines may share their start with the next text's first line.
                new = np.flatnonzero(np.diff(line, prepend=-1))
                row, start = line[new], word.start[new]
                end = word.end[np.append(new, len(line))[1:] - 1]
                chars = np.zeros(len(texts.data) + 1, np.int64)
                np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
                long = chars[end] - chars[start] >= min_chars
                row, start, end = row[long], start[long], end[long]
                k1, k2 = texts.hashes(start, end), texts.hashes(start, end, second=True)
                owner = at.owner[row]
                first = np.zeros(len(row), bool)
                first[np.unique(k1 ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                return_index=True)[1]] = True
                line_no = row - np.searchsorted(at.owner, owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)),
                     batch["doc_id"].take(pa.array(owner + texts.first)),
                     batch["text_key"].take(pa.array(owner + texts.first)),
                     pa.array(line_no.astype(np.int32)), pa.array(first)],
                    ["k1", "k2", "doc_id", "text_key", "line_no", "first"])
    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, gone = [], [], []
        for text, drop in zip(pc.struct_field(batch["row"], "text"), batch["drop"]):
            text, drop = text.as_py() or "", set(drop.as_py() or ())
            parts = text.split("\n") if drop else None
            total.append(len(parts) if drop else text.count("\n") + 1)
            gone.append(len(drop))
            kept.append("\n".join(x for i, x in enumerate(parts) if i not in drop) if drop else text)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(kept, pa.string()), pa.array(total, pa.int64()),
             pa.array(gone, pa.int64())], ["row", "kept_text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that ``min_docs`` or more documents share.

    Returns ``row`` (the input row as a struct), ``kept_text``, ``n_lines`` (before
    dropping) and ``n_dropped``.
    """
    # Rows that repeat a doc_id with another text have lines of their own.
    text_key = F.xxhash64("text").alias("text_key")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = stored(docs.select("doc_id", "text", text_key).mapInArrow(
        _line_keys(min_chars),
        f"k1 bigint, k2 bigint, doc_id {kind}, text_key bigint, line_no int, first boolean"), "line_keys")
    shared = stored(keys.groupBy("k1", "k2").agg(
        F.sum(F.col("first").cast("bigint")).alias("n_docs"), F.count(F.lit(1)).alias("n_rows"),
        F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs), "shared_lines")
    drops = (join_counted(keys, shared, ["k1", "k2"], "n_rows", "doc_id")
             .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("drop_id"), F.col("text_key").alias("drop_key"))
             .agg(F.collect_set("line_no").alias("drop")))
    rows = docs.select("doc_id", text_key, F.struct(*docs.columns).alias("row"))
    joined = rows.join(drops, F.col("doc_id").eqNullSafe(F.col("drop_id"))
                       & (F.col("text_key") == F.col("drop_key")), "left")
    result = (StructType().add("row", rows.schema["row"].dataType).add("kept_text", StringType())
              .add("n_lines", LongType()).add("n_dropped", LongType()))
    return joined.select("row", "drop").mapInArrow(_without_lines, result)
