"""The dashboard's list of latest transactions, as rows and as displayed text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.records import NUMBERED_RECORDS_CTE
from paysift.operators.reports import top_k


def recent_transactions(fact: DataFrame, dim_account: DataFrame, k: int = 20) -> DataFrame:
    """The k facts with the highest Transaction_ID, with both account IDs.

    The top k facts are taken first and only their k keys are resolved: the
    dimension is cut down to those keys with a broadcast semi join, so the
    lookup never shuffles the dimension.
    """
    latest = top_k(fact, k, [F.desc("Transaction_ID")])
    keys = latest.select(F.explode(F.array("Sender_Account_Key", "Receiver_Account_Key"))
                         .alias("Account_Key")).distinct()
    wanted = dim_account.join(F.broadcast(keys), "Account_Key", "left_semi")
    senders = wanted.select(F.col("Account_Key").alias("_s_key"), F.col("Account_ID").alias("Sender_ID"))
    receivers = wanted.select(F.col("Account_Key").alias("_r_key"),
                              F.col("Account_ID").alias("Receiver_ID"))
    return (latest.join(F.broadcast(senders), latest["Sender_Account_Key"] == senders["_s_key"], "left")
            .join(F.broadcast(receivers), latest["Receiver_Account_Key"] == receivers["_r_key"], "left")
            .select("rank", "Transaction_ID", "type", "amount", "Sender_ID", "Receiver_ID", "isFraud"))


def amount_text(amount: str = "amount") -> F.Column:
    """Amount with exactly two decimals, no digit grouping (12.5 -> '12.50')."""
    return F.col(amount).cast("decimal(20,2)").cast("string")


def transaction_report(recent: DataFrame) -> DataFrame:
    """The latest transactions as displayed: amount text and the label as Yes or No."""
    return recent.select(
        "rank", "Transaction_ID", "type", amount_text("amount").alias("amount_text"),
        "Sender_ID", "Receiver_ID",
        F.when(F.col("isFraud") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("fraud_text"))


_RECENT = """
rt AS (SELECT row_number() OVER (ORDER BY Transaction_ID DESC) AS rank, Transaction_ID, type,
              amount, nameOrig AS Sender_ID, nameDest AS Receiver_ID, isFraud
       FROM n ORDER BY Transaction_ID DESC LIMIT 20)
"""



def _with_numbered(sql: str) -> str:
    return f"WITH {NUMBERED_RECORDS_CTE}, {_RECENT} {sql}"


RECENT_TRANSACTIONS_SQL = _with_numbered("SELECT * FROM rt")

TRANSACTION_REPORT_SQL = _with_numbered("""
SELECT rank, Transaction_ID, type, CAST(CAST(amount AS DECIMAL(20,2)) AS VARCHAR) AS amount_text,
       Sender_ID, Receiver_ID, CASE WHEN isFraud = 1 THEN 'Yes' ELSE 'No' END AS fraud_text
FROM rt
""")
