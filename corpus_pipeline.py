"""From raw documents to tokens: five stages, each working on all that the one before kept.

Every stage takes (spark, docs, data_dir), where ``docs`` is a stored table, and returns
a DataFrame.  All but the last return the columns of ``docs``, whatever further
columns it has.  No stage fails on odd rows: a null text counts as empty, an empty
table gives an empty result, and rows that repeat a doc_id are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import bpe, decontaminate, jaccard_join, line_dedup, quality_rules
from paysift.llm.frames import stored

# Near copies share at least this percentage of their five-word shingles.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; documents without words fail them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.judge(docs, labels).where("kept").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of equal rows one stays, too.  Documents without words are no copies of each other.
    """
    # An id may repeat, so a row is known by its id and its place in the stored table.
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("place"))
    groups = jaccard_join.link_documents(docs.select(key.alias("doc_id"), "text"), n=NEAR_WORDS, percent=NEAR_PERCENT)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id.place").alias("_place"))
    return docs.withColumn("_place", F.monotonically_increasing_id()).join(copies, "_place", "left_anti").select(*docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; a document without words contains none."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.benchmark_matches(docs, benchmark).where(F.size("matches") == 0).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; an empty text has none."""
    ranks = bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark_texts),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
