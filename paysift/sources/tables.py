"""Readers for the input tables, each with a declared schema.

A data folder holds one Parquet table per name (``txn_log.parquet`` and so
on).  Declaring the schema binds columns by name, skips inference and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction log: one row per record received, copies included."""
    return spark.read.schema(schemas.TXN_LOG).parquet(table_path(data_dir, "txn_log"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the CSV export files of the second switch feed."""
    return spark.read.schema(schemas.LOG_LINES).parquet(table_path(data_dir, "log_lines"))


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests as received: id, receive time and the raw JSON body."""
    return spark.read.schema(schemas.SCORE_REQUESTS).parquet(table_path(data_dir, "score_requests"))


def read_known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dimension of an earlier load."""
    return spark.read.schema(schemas.KNOWN_ACCOUNTS).parquet(table_path(data_dir, "known_accounts"))
