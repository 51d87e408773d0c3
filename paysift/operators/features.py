"""Sender behaviour features and the analytics base table (one row per transaction).

For each sender: the number of its records (null amounts included) and the
mean of its non-null amounts.  Each transaction carries its sender's figures
and ``amount_vs_avg = amount / (sender_avg_amount + 1)`` (0 when that divisor
is 0).  The figures cover all of the sender's records, the row itself and
later rows included, exactly as the fraud model was designed to see them.

The per-sender table is built with partial aggregation and joined back with
the hot-key split of ``paysift.operators.skew``, so the bulk payer's rows are
spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import amount_vs_avg, money_mean
from paysift.operators.records import NUMBERED_RECORDS_CTE
from paysift.operators.reports import top_k
from paysift.operators.skew import hot_keys, skew_safe_lookup
from paysift.session import COMPACT, new_run_dir

NULL_SENDER = "0"
FEATURE_INPUTS = ("Transaction_ID", "Sender_ID", "amount", "type", "isFraud")


def sender_stats(rows: DataFrame, sender_col: str = "Sender_ID") -> DataFrame:
    """Per non-null sender: sender_tx_count and sender_avg_amount (null if no amount)."""
    return sender_figures(rows.where(F.col(sender_col).isNotNull()), sender_col)


def sender_figures(rows: DataFrame, sender_col: str = "Sender_ID") -> DataFrame:
    """The same figures with a row for null senders, if there are any."""
    return (rows.groupBy(sender_col)
            .agg(F.count(F.lit(1)).alias("sender_tx_count"),
                 money_mean("amount").alias("sender_avg_amount")))


def attach_sender_stats(rows: DataFrame, stats: DataFrame, sender_col: str = "Sender_ID",
                        salt_source: str = "Transaction_ID") -> DataFrame:
    """Add the sender's count and mean to each row; rows of unknown senders get nulls."""
    total = rows.where(F.col(sender_col).isNotNull()).count()
    hot = hot_keys(stats, sender_col, total_rows=total, count_col="sender_tx_count")
    return skew_safe_lookup(rows, sender_col, stats, sender_col,
                            [("sender_tx_count", "sender_tx_count"),
                             ("sender_avg_amount", "sender_avg_amount")],
                            hot, salt_source=salt_source)


def analytics_base_table(star: DataFrame) -> DataFrame:
    """The feature table from star-joined facts (Transaction_ID, Sender_ID, amount, ...).

    Null senders form no group: their features are 0 and their ID becomes
    '0'.  Afterwards nulls are filled: amounts, means and ratios with 0, type
    with '0', the label with 0.

    The columns used are stored first: they are read for the senders' figures and
    again for the rows, and the join behind them should run once.
    """
    path = new_run_dir(star.sparkSession, "feature_inputs")
    star.select(*FEATURE_INPUTS).write.parquet(path, **COMPACT)
    rows = star.sparkSession.read.parquet(path)
    return filled(attach_sender_stats(rows, sender_stats(rows)))


def filled(featured: DataFrame) -> DataFrame:
    """The feature table's columns from rows that carry their sender's figures, with nulls filled."""
    ratio = amount_vs_avg("amount", "sender_avg_amount")
    return featured.select(
        "Transaction_ID",
        F.coalesce("Sender_ID", F.lit(NULL_SENDER)).alias("Sender_ID"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("type", F.lit("0")).alias("type"),
        F.coalesce("sender_tx_count", F.lit(0)).cast("bigint").alias("sender_tx_count"),
        F.coalesce("sender_avg_amount", F.lit(0.0)).alias("sender_avg_amount"),
        F.coalesce(ratio, F.lit(0.0)).alias("amount_vs_avg"),
        F.coalesce("isFraud", F.lit(0)).cast("int").alias("isFraud"))


def sender_profiles(abt: DataFrame) -> DataFrame:
    """One stored profile per Sender_ID of the feature table: count and mean amount.

    The figures are constant per sender in the feature table, so the
    aggregation only picks them up; null senders appear as '0' with 0 and 0.
    """
    return abt.groupBy("Sender_ID").agg(F.max("sender_tx_count").alias("sender_tx_count"),
                                        F.max("sender_avg_amount").alias("sender_avg_amount"))


def write_profiles(profiles: DataFrame, path: str, partitions: int) -> None:
    """Store profiles sorted by Sender_ID, so point lookups prune files and row groups."""
    from paysift.sources.sinks import write_version
    write_version(profiles.repartitionByRange(partitions, "Sender_ID").sortWithinPartitions("Sender_ID"),
                  path)


def unusual_transactions(abt: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest amount_vs_avg (ties: lower Transaction_ID first)."""
    ranked = top_k(abt, k, [F.desc("amount_vs_avg"), F.asc("Transaction_ID")])
    return ranked.select("rank", "Transaction_ID", "Sender_ID", "type", "amount",
                         "sender_tx_count", "sender_avg_amount", "amount_vs_avg", "isFraud")


def first_senders(abt: DataFrame, k: int = 1000) -> DataFrame:
    """The k distinct senders that appear first, with their first Transaction_ID."""
    firsts = abt.groupBy("Sender_ID").agg(F.min("Transaction_ID").alias("first_transaction_id"))
    ranked = top_k(firsts, k, [F.asc("first_transaction_id")], rank_col="position")
    return ranked.select("position", "Sender_ID", "first_transaction_id")


ABT_FROM_NUMBERED_SQL = """
s AS (SELECT nameOrig, count(*) AS c,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(amount), 0) AS a
      FROM n WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
abt AS (SELECT n.Transaction_ID, coalesce(n.nameOrig, '0') AS Sender_ID,
               coalesce(n.amount, 0.0) AS amount, coalesce(n.type, '0') AS type,
               CAST(coalesce(s.c, 0) AS BIGINT) AS sender_tx_count,
               coalesce(s.a, 0.0) AS sender_avg_amount,
               coalesce(CASE WHEN s.a + 1 = 0 THEN 0.0 ELSE n.amount / (s.a + 1) END, 0.0)
                 AS amount_vs_avg,
               CAST(coalesce(n.isFraud, 0) AS INTEGER) AS isFraud
        FROM n LEFT JOIN s ON n.nameOrig = s.nameOrig)
"""

_ABT = f"{NUMBERED_RECORDS_CTE}, {ABT_FROM_NUMBERED_SQL}"

ANALYTICS_BASE_TABLE_SQL = f"WITH {_ABT} SELECT * FROM abt"

SENDER_PROFILES_SQL = f"""
WITH {_ABT}
SELECT Sender_ID, max(sender_tx_count) AS sender_tx_count,
       max(sender_avg_amount) AS sender_avg_amount
FROM abt GROUP BY Sender_ID
"""

UNUSUAL_TRANSACTIONS_SQL = f"""
WITH {_ABT}
SELECT row_number() OVER (ORDER BY amount_vs_avg DESC, Transaction_ID) AS rank, Transaction_ID,
       Sender_ID, type, amount, sender_tx_count, sender_avg_amount, amount_vs_avg, isFraud
FROM abt ORDER BY amount_vs_avg DESC, Transaction_ID LIMIT 20
"""

FIRST_SENDERS_SQL = f"""
WITH {_ABT},
fs AS (SELECT Sender_ID, min(Transaction_ID) AS first_transaction_id FROM abt GROUP BY Sender_ID)
SELECT row_number() OVER (ORDER BY first_transaction_id) AS position, Sender_ID,
       first_transaction_id
FROM fs ORDER BY first_transaction_id LIMIT 1000
"""
