"""Jobs over a folder of corpus tables; each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import (bpe, decontaminate, jaccard_join, licence_scan, quality_rules, secret_scan,
                         span_dedup, vector_search)
from paysift.llm import line_dedup as lines


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups: documents linked by 90% common three-word shingles."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur elsewhere: sizes and a digest of the rest."""
    kept = span_dedup.drop_repeated_strings(_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return kept.select("row.doc_id", size.alias("n_bytes"), "n_removed", "n_spans",
                       _sha256("kept").alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without shared lines: line counts and a digest of the remaining text."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind the decision."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, by paragraph and licence family."""
    return licence_scan.find_licences(_table(spark, data_dir, "documents"))


def contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items that it contains, and whether there are any."""
    found = decontaminate.benchmark_matches(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again.

    ``tokenizer_dir`` holds the rank file; the default is the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_rank_file(f"{folder}/byte_bpe_50k.tiktoken")
    return bpe.digests(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials, by kind and position."""
    return secret_scan.secret_spans(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector."""
    return vector_search.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
