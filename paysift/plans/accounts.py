"""Jobs that build and read tables of accounts: one master list over all feeds, and statements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.accounts import account_statements as statements
from paysift.operators.accounts import clean_account
from paysift.operators.records import distinct_records
from paysift.plans.incremental import new_accounts
from paysift.plans.intake import csv_log_ingest
from paysift.session import new_run_dir
from paysift.sources import tables
from paysift.sources.requests import parse_score_requests
from paysift.sources.sinks import read_latest, write_version


def write_statements(records: DataFrame, table_dir: str) -> None:
    """Publish the statements of all accounts, sorted so that one account's rows lie in few files."""
    write_version(statements(records).sortWithinPartitions("Account_ID", "entry_no"), table_dir)


def read_statement(spark: SparkSession, table_dir: str, account_id: str) -> DataFrame:
    """One account's statement; the scan skips files and row groups without it."""
    return read_latest(spark, table_dir).where(F.col("Account_ID") == account_id).orderBy("entry_no")


def master_list(known: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """What each raw ID means: its clean Account_ID, that account's key, and whether the account is new.

    ``known`` has Account_ID and Account_Key.  Its own spellings are listed, too.  Known accounts
    keep their lowest key; new ones are numbered after the highest, in an order that depends on
    the IDs alone.  Null IDs and those that are empty after cleaning are left out.
    """
    spellings = (raw_ids.select("raw_id").unionByName(known.select(F.col("Account_ID").alias("raw_id"))).distinct()
                 .withColumn("Account_ID", clean_account("raw_id")).where(F.col("Account_ID") != ""))
    cleaned = known.select(clean_account("Account_ID").alias("Account_ID"), "Account_Key")
    kept = cleaned.groupBy("Account_ID").agg(F.min("Account_Key").alias("Account_Key"))
    keys = (kept.withColumn("is_new", F.lit(False))
            .unionByName(new_accounts(spellings.select("Account_ID"), cleaned).withColumn("is_new", F.lit(True))))
    return spellings.join(keys, "Account_ID").select("raw_id", "Account_ID", "Account_Key", "is_new")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of all accounts in the log, written as a table and read back."""
    path = new_run_dir(spark, "account_statements")
    write_statements(distinct_records(tables.read_txn_log(spark, data_dir)), path)
    return read_latest(spark, path)


def account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master list over both switch feeds, valid scoring requests and the earlier load, stored."""
    requests = parse_score_requests(tables.read_score_requests(spark, data_dir)).where(F.col("error").isNull())
    feeds = [(tables.read_txn_log(spark, data_dir), "nameOrig", "nameDest"),
             (csv_log_ingest(spark, data_dir), "nameOrig", "nameDest"), (requests, "sender_id", "receiver_id")]
    used = reduce(DataFrame.unionByName, (
        rows.select(F.explode(F.array(*names)).alias("raw_id")).distinct() for rows, *names in feeds))
    raw_dir, path = new_run_dir(spark, "raw_accounts"), new_run_dir(spark, "account_master")
    used.write.parquet(f"{raw_dir}/ids")
    write_version(master_list(tables.read_known_accounts(spark, data_dir), spark.read.parquet(f"{raw_dir}/ids")), path)
    return read_latest(spark, path)
