"""Incremental loads: extending the account dimension and merging log batches by seq_no.

A merge adds its new rows to the stored table in one step (see
``paysift.sources.sinks``), so a failed merge leaves the table as it was, and
re-merging a batch adds nothing because every row it would add is already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators.numbering import dense_index
from paysift.operators.records import clean_money, distinct_records
from paysift.operators.skew import hot_keys, skew_safe_lookup
from paysift.sources.sinks import SEED, add_rows, read_added

MERGED_FACT_COLUMNS = ("seq_no", "step", "Sender_Account_Key", "Receiver_Account_Key", "type",
                       "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                       "isFraud")


def seed_table(rows: DataFrame, table_dir: str) -> None:
    """Seed a stored table; a table that is already seeded keeps its rows."""
    add_rows(rows, table_dir, SEED)


def read_table(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    return read_added(spark, table_dir, schema).drop("batch_id")


def new_accounts(accounts: DataFrame, dim: DataFrame) -> DataFrame:
    """Accounts missing from ``dim``, keyed max(key)+1, +2, ... in md5 order; nulls are skipped."""
    top = dim.agg(F.max("Account_Key")).first()[0]
    start = -1 if top is None else int(top)
    fresh = (accounts.where(F.col("Account_ID").isNotNull()).distinct()
             .join(dim.select("Account_ID"), "Account_ID", "left_anti"))
    numbered = dense_index(fresh, [F.md5("Account_ID"), F.col("Account_ID")], "_pos")
    return numbered.select((F.col("_pos") + F.lit(start + 1)).cast("bigint").alias("Account_Key"),
                           "Account_ID")


def log_accounts(log: DataFrame) -> DataFrame:
    return log.select(F.explode(F.array("nameOrig", "nameDest")).alias("Account_ID"))


def upsert_accounts(spark: SparkSession, dim_dir: str, log: DataFrame) -> int:
    """Add the log's new accounts to the stored dimension; returns how many were added."""
    dim = read_table(spark, dim_dir, schemas.DIM_ACCOUNT)
    added = new_accounts(log_accounts(log), dim)
    count = added.count()
    if count:
        add_rows(added, dim_dir)
    return count


def resolve_account_keys(log: DataFrame, dim: DataFrame, salt_source: str) -> DataFrame:
    """Add Sender_Account_Key and Receiver_Account_Key by exact account ID (null stays null)."""
    dims = dim.select("Account_ID", "Account_Key").where(F.col("Account_ID").isNotNull())
    out = log
    for col, key in (("nameOrig", "Sender_Account_Key"), ("nameDest", "Receiver_Account_Key")):
        hot = hot_keys(log.select(F.col(col).alias("Account_ID")).where(F.col("Account_ID").isNotNull()),
                       "Account_ID")
        out = skew_safe_lookup(out, col, dims, "Account_ID", [("Account_Key", key)], hot,
                               salt_source=salt_source)
    return out


def merge_fact_batch(batch: DataFrame, dim_dir: str, fact_dir: str) -> int:
    """Merge one log batch into the stored facts by seq_no; returns the rows inserted.

    New accounts go into the dimension first; then the batch's records whose
    seq_no the table lacks are keyed and written as one new load folder.
    """
    spark = batch.sparkSession
    records = clean_money(distinct_records(batch)).checkpoint(eager=True)
    upsert_accounts(spark, dim_dir, records)
    low, high = records.agg(F.min("seq_no"), F.max("seq_no")).first()
    if low is None:
        return 0
    # Only stored rows in the batch's seq_no range can collide; the range filter
    # reaches the Parquet scan, which skips files and row groups outside it.
    existing = read_added(spark, fact_dir).select("seq_no").where(F.col("seq_no").between(low, high))
    fresh = records.join(existing, "seq_no", "left_anti").checkpoint(eager=True)
    count = fresh.count()
    if count:
        dim = read_table(spark, dim_dir, schemas.DIM_ACCOUNT)
        keyed = resolve_account_keys(fresh, dim, salt_source="seq_no")
        add_rows(keyed.select(*MERGED_FACT_COLUMNS), fact_dir)
    return count


def empty_fact_table(spark: SparkSession, fact_dir: str) -> None:
    schema = ", ".join(f"{c} {t}" for c, t in (
        ("seq_no", "bigint"), ("step", "bigint"), ("Sender_Account_Key", "bigint"),
        ("Receiver_Account_Key", "bigint"), ("type", "string"), ("amount", "double"),
        ("oldbalanceOrg", "double"), ("newbalanceOrig", "double"), ("oldbalanceDest", "double"),
        ("newbalanceDest", "double"), ("isFraud", "int")))
    seed_table(spark.createDataFrame([], schema), fact_dir)


def read_facts(spark: SparkSession, fact_dir: str) -> DataFrame:
    return read_added(spark, fact_dir).select(*MERGED_FACT_COLUMNS)


def account_key_upsert(known_accounts: DataFrame, txns: DataFrame, dim_dir: str) -> DataFrame:
    """Extend a stored copy of ``known_accounts`` with the log's new accounts, in place.

    Returns the whole dimension with ``is_new`` marking the added accounts.
    """
    spark = txns.sparkSession
    seed_table(known_accounts.select("Account_Key", "Account_ID"), dim_dir)
    before = known_accounts.agg(F.max("Account_Key")).first()[0]
    upsert_accounts(spark, dim_dir, txns)
    dim = read_table(spark, dim_dir, schemas.DIM_ACCOUNT)
    top = -1 if before is None else int(before)
    return dim.select("Account_Key", "Account_ID", (F.col("Account_Key") > F.lit(top)).alias("is_new"))


ACCOUNT_KEY_UPSERT_SQL = """
WITH acc AS (SELECT DISTINCT a FROM (SELECT nameOrig AS a FROM txn_log UNION ALL
                                     SELECT nameDest FROM txn_log) WHERE a IS NOT NULL),
fresh AS (SELECT a FROM acc WHERE NOT EXISTS (SELECT 1 FROM known_accounts k WHERE k.Account_ID = acc.a)),
top AS (SELECT coalesce(max(Account_Key), -1) AS m FROM known_accounts)
SELECT Account_Key, Account_ID, false AS is_new FROM known_accounts
UNION ALL
SELECT CAST(m + row_number() OVER (ORDER BY md5(a), a) AS BIGINT), a, true FROM fresh, top
"""
