"""Stored outputs: what another process finds, and what a failed or cut-off write leaves."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from paysift.plans import backtest
from paysift.session import new_run_dir
from paysift.sources.sinks import FINISHED, add_rows, read_added, read_latest
from paysift.sources.tables import read_txn_log

# Few small trees: these tests are about the outputs, not about the model's quality.
SMALL = {"maxIter": 2, "maxDepth": 2}


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_txn_log(spark, f"{data_root}/sf0.001")


def test_cut_off_attempt_is_never_read(spark):
    table = new_run_dir(spark, "added")
    add_rows(spark.range(3), table, 0)
    # What an attempt leaves that ended before it was recorded.
    spark.range(50).write.parquet(f"{table}/version=00000000000000000000-cutoff")
    add_rows(spark.range(100), table, 1)
    add_rows(spark.range(100), table, 1)
    add_rows(spark.range(5), table)
    add_rows(spark.range(5), table)
    counts = {r.batch_id: r["count"] for r in read_added(spark, table).groupBy("batch_id").count().collect()}
    assert counts == {0: 3, 1: 100, None: 10}
    assert spark.read.parquet(f"{table}/{FINISHED}").count() == 5


def test_later_records_change_no_other_score(spark, log):
    """With other amounts in half of the later records, the scores of the others stay."""
    n = log.select("seq_no").distinct().count()
    cut = log.select("seq_no").distinct().orderBy("seq_no").collect()[n - -(-n // 5)].seq_no
    changed = log.withColumn("amount", F.when((F.col("seq_no") >= cut) & (F.col("seq_no") % 2 == 0), F.lit(1e6))
                             .otherwise(F.col("amount")))
    out = new_run_dir(spark, "backtest")
    before = {r.Transaction_ID: r for r in backtest.backtest(log, f"{out}/a", **SMALL).collect()}
    after = {r.Transaction_ID: r for r in backtest.backtest(changed, f"{out}/b", **SMALL).collect()}
    same = sum(before[i] == after[i] for i in before)
    assert sorted(before) == sorted(after) == list(range(n - -(-n // 5), n))
    assert len(before) // 3 < same < len(before)
    matrix = read_latest(spark, f"{out}/a/confusion_matrix")
    assert matrix.agg(F.sum("count")).first()[0] == len(before)
