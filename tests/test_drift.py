"""Feature drift on made-up rows, and on the test tables against a plain count."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.ml import drift

ROW = "Transaction_ID bigint, amount double, type string, sender_tx_count bigint, sender_avg_amount double, amount_vs_avg double"


def test_drift_of_small_tables(spark):
    old = spark.createDataFrame([(i, float(i), "A" if i < 5 else "B", 1, 2.0, 0.5) for i in range(20)], ROW)
    new = spark.createDataFrame([(i, 100.0, "C", 1, 3.0, 0.5) for i in range(4)], ROW)
    rows = {(r.feature, r.bin): r for r in drift.feature_drift(old, new).collect()}
    assert [rows["amount", i].upper_limit for i in range(1, 11)] == [1.0, 3.0, 5.0, 7.0, 9.0, 11.0, 13.0, 15.0, 17.0, None]
    assert {rows["amount", i].log_share for i in range(1, 11)} == {0.1}
    assert rows["amount", 10].request_share == 1.0 and rows["amount", 10].drift == pytest.approx(0.9 * math.log(10))
    assert [(rows["type", i].type, rows["type", i].log_share, rows["type", i].request_share) for i in (1, 2, 3)] == [
        ("A", 0.25, 0.0), ("B", 0.75, 0.0), ("C", 0.0, 1.0)]
    # One distinct value gives one limit and an empty last bin.
    assert [(rows["sender_tx_count", i].log_share, rows["sender_tx_count", i].request_share) for i in (1, 2)] == [(1, 1), (0, 0)]
    assert rows["sender_tx_count", 1].feature_drift == 0
    assert rows["sender_avg_amount", 2].request_share == 1.0
    assert {r.log_share for r in drift.feature_drift(old.limit(0), new).collect()} == {0.0}


def test_limits_are_exact_without_ranking_all_values(spark, monkeypatch):
    monkeypatch.setattr(DataFrame, "repartitionByRange", None)
    rows = spark.range(30_000).select(
        (F.col("id") * 7919 % 30_000 / 4).alias("amount"), F.greatest(F.col("id") - 20_000, F.lit(1)).alias("sender_tx_count"),
        (-F.col("id")).cast("double").alias("sender_avg_amount"), F.lit(float("inf")).alias("amount_vs_avg"))
    limits = drift.bin_limits(rows)
    assert limits["amount"] == [(3000 * k - 1) / 4 for k in range(1, 10)]
    assert limits["sender_tx_count"] == [1.0] + [3000.0 * k - 1 - 20_000 for k in (7, 8, 9)]
    assert limits["sender_avg_amount"] == [3000.0 * k - 30_000 for k in range(1, 10)]
    assert limits["amount_vs_avg"] == [float("inf")]
