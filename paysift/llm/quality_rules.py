"""Quality filtering: rules about a text's form, then a language score.

The score compares two multinomials over hashed one- and two-word grams: one
counted on trusted documents, one on the whole corpus.  A document's mean log
ratio per gram says whether it reads more like the trusted texts or like what
else is in the corpus.  Every document at or above one fixed threshold is kept.

The corpus counts cover all documents.  The trusted texts are a sample of at
most ``MAX_TRUSTED`` labelled documents, the ones with the lowest hashes of
their ids.

Odd input: a null or empty text has no words and is rejected; repeated rows are
scored each for itself; without trusted documents all scores are 0 and only the
rules decide; an empty table gives an empty result; other columns pass
unchanged inside ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from paysift.llm.text import LOWER, Texts, lines, mix, ngrams, repeated, slices, words

BUCKETS = 1 << 17
MAX_TRUSTED = 20_000
# Mean log ratio per gram that a document must reach.
THRESHOLD = -0.25
SMOOTHING = 3.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all one- and two-word grams, lower-cased, and the texts that hold them."""
    low = Texts(texts.first, LOWER[texts.data], texts.offsets)
    at = words(low)
    one = low.hashes(at.start, at.end)
    two, first = ngrams(one, at.owner, 2)
    gram = np.concatenate([one, two]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return gram.astype(np.int64), np.concatenate([at.owner, at.owner[first]])


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> list:
    """Ids of at most ``limit`` documents labelled as good and not toxic."""
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    return [r.doc_id for r in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()]


def gram_scores(docs: DataFrame, trusted: list, buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of each bucket's probability in trusted texts to that in the corpus."""
    if not trusted:
        return np.zeros(buckets)
    shared = docs.sparkSession.sparkContext.broadcast(pa.array(trusted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            good = pc.is_in(batch["doc_id"], value_set=shared.value.cast(batch["doc_id"].type))
            good = good.to_numpy(zero_copy_only=False)
            for texts in slices(batch["text"]):
                gram, owner = _grams(texts)
                total[0] += np.bincount(gram, minlength=buckets)
                total[1] += np.bincount(gram[good[owner + texts.first]], minlength=buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["gram", "corpus", "good"])

    # One row per bucket at most reaches the driver.
    counts = (docs.select("doc_id", "text").mapInArrow(count, "gram bigint, corpus bigint, good bigint")
              .groupBy("gram").agg(F.sum("corpus").alias("corpus"), F.sum("good").alias("good")).toPandas())
    corpus, good = np.zeros(buckets), np.zeros(buckets)
    corpus[counts["gram"]], good[counts["gram"]] = counts["corpus"], counts["good"]
    # Rare grams say little: the smoothing draws their ratio towards 1.
    expected = corpus * good.sum() / max(1.0, corpus.sum())
    return np.log((good + SMOOTHING) / (expected + SMOOTHING))


def _rules(texts: Texts) -> list[np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, and words in repeated windows."""
    n, at = len(texts), words(texts)
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    word_chars = np.bincount(at.owner, chars[at.end] - chars[at.start], n)
    symbols = np.bincount(texts.owner(np.flatnonzero(SYMBOLS[texts.data])), minlength=n)

    line = lines(texts)
    with_word = np.searchsorted(at.start, line.end) > np.searchsorted(at.start, line.start)
    owner = line.owner[with_word]
    keys = _of_text(texts.hashes(line.start[with_word], line.end[with_word]), owner)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False

    window, first = ngrams(texts.hashes(at.start, at.end), at.owner, 5)
    first = first[repeated(_of_text(window, at.owner[first]))]
    covered = np.zeros(len(at.start), bool)
    for k in range(5):
        covered[first + k] = True
    return [at.counts(n), word_chars.astype(np.int64), symbols,
            np.bincount(owner[again], minlength=n), np.bincount(at.owner[covered], minlength=n)]


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its counts, its score, and whether to keep it."""
    scores = docs.sparkSession.sparkContext.broadcast(gram_scores(docs, trusted_ids(labels)))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = [], []
            for texts in slices(pc.struct_field(batch["row"], "text")):
                found.append(_rules(texts))
                gram, owner = _grams(texts)
                total = np.bincount(owner, scores.value[gram], len(texts))
                score.append(total / np.maximum(1, np.bincount(owner, minlength=len(texts))))
            columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * len(counts)
            score = np.concatenate(score) if score else np.zeros(0)
            failed = (columns[0] < MIN_WORDS) | (100 * columns[4] > MAX_REPEATED_PERCENT * columns[0])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *(pa.array(c.astype(np.int64)) for c in columns), pa.array(failed),
                 pa.array(~failed & (score >= threshold)), pa.array(score)],
                ["row", *counts, "base_failed", "kept", "score"])

    schema = docs.select(F.struct(*docs.columns).alias("row")).schema
    for name in counts:
        schema = schema.add(name, LongType())
    schema = schema.add("base_failed", BooleanType()).add("kept", BooleanType()).add("score", DoubleType())
    return rows.mapInArrow(run, schema)
