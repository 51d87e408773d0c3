"""Money trails on a few made-up payments, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators import trails


def log(spark, *rows):
    """Records from (seq_no, step, type, amount, sender, receiver, isFraud)."""
    return spark.createDataFrame([(n, s, t, a, o, 0.0, 0.0, d, 0.0, 0.0, f, 0) for n, s, t, a, o, d, f in rows],
                                 schemas.TXN_LOG)


def test_trail_follows_time_and_ends_in_cycles(spark):
    rows = log(spark, (1, 5, "CASH_OUT", 1.0, "V", "A", 1), (2, 5, "TRANSFER", 1.0, "B", "C", 0),
               (3, 5, "TRANSFER", 1.0, "A", "B", 0),  # the same step, in any order: A, B, C
               (4, 4, "TRANSFER", 1.0, "A", "EARLY", 0),  # before A was reached
               (5, 9, "TRANSFER", 1.0, "C", "A", 0), (6, 9, "TRANSFER", 1.0, "C", "C", 0),
               (7, 9, "PAYMENT", 1.0, "C", "M", 0), (8, 12, "TRANSFER", 1.0, "A", "D", 0),
               (9, 8, "TRANSFER", 1.0, "C", "D", 0), (10, 10, "TRANSFER", 1.0, "D", "E", 0),
               (11, 7, "TRANSFER", 1.0, "V", "B", 1), (12, None, "TRANSFER", 1.0, "A", "X", 1))
    assert {tuple(r) for r in trails.fraud_money_trail(rows).collect()} == {
        ("A", 5, True), ("B", 5, True), ("C", 5, False), ("D", 8, False), ("E", 10, False)}


def test_first_cash_out_within_a_day(spark):
    rows = log(spark, (1, 10, "TRANSFER", 5.0, "V", "A", 1), (2, 10, "CASH_OUT", 4.0, "A", "X", 0),
               (3, 10, "TRANSFER", 6.0, "V", "A", 0), (4, 34, "CASH_OUT", float("nan"), "A", "X", 0),
               (5, 9, "TRANSFER", 7.0, "V", "B", 0), (6, 34, "CASH_OUT", 1.0, "B", "X", 0),  # 25 steps later
               (7, 47, "TRANSFER", 8.0, "V", "C", 0), (8, 49, "CASH_OUT", 2.0, "C", "X", 0),
               (9, 20, "CASH_OUT", 3.0, "D", "X", 0), (10, 20, "CASH_OUT", 3.0, "D", "X", 0), (11, 19, "TRANSFER", 9.0, "V", "D", 0))
    found = {r.seq_no: (r.cash_out_seq_no, r.cash_out_amount, r.delay) for r in trails.transfer_cash_out_chains(rows).collect()}
    assert found == {1: (2, 4.0, 0), 3: (4, None, 24), 7: (8, 2.0, 2), 11: (9, 3.0, 1)}


def test_velocity_counts_steps_not_rows(spark):
    rows = log(spark, *[(i, s, "PAYMENT", a, "A", "M", 0) for i, (s, a) in enumerate(
        [(1, 1.0), (1, None), (24, 2.0), (25, 4.0), (100, float("nan"))])])
    assert {tuple(r) for r in trails.sender_velocity(rows).collect()} == {
        ("A", 1, 2, 1.0), ("A", 24, 3, 3.0), ("A", 25, 2, 6.0), ("A", 100, 1, 0.0)}


def test_chains_read_a_busy_account_once(spark):
    log = spark.range(1000).select(
        F.col("id").alias("seq_no"), F.lit(5).cast("bigint").alias("step"),
        F.when(F.col("id") % 10 == 9, "CASH_OUT").otherwise("TRANSFER").alias("type"), F.lit(1.0).alias("amount"),
        F.lit("C1").alias("nameOrig"), F.lit("C1").alias("nameDest"), F.lit(0).alias("isFraud"))
    chains = trails.transfer_cash_out_chains(log)
    assert chains.count() == 900 and chains.where("cash_out_seq_no != seq_no - seq_no % 10 + 9").isEmpty()
    assert "unboundedfollowing" not in chains._jdf.queryExecution().executedPlan().toString()
