"""Incremental loads: re-merging changes nothing, and keys resolve to the right accounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift import schemas
from paysift.plans import incremental
from paysift.session import new_run_dir


def log_rows(spark, seqs):
    # made-up records: sender C<n mod 7>, receiver M<n mod 3>, one null sender
    rows = [(s, 1, "PAYMENT", 1.0, None if s == 5 else f"C{s % 7}", 0.0, 0.0, f"M{s % 3}", 0.0, 0.0, 0, 0)
            for s in seqs]
    return spark.createDataFrame(rows, schemas.TXN_LOG)


def test_merge_is_idempotent_and_resolves_accounts(spark):
    run = new_run_dir(spark, "merge")
    dim_dir, fact_dir = f"{run}/dim", f"{run}/fact"
    known = spark.createDataFrame([(0, "C1"), (1, "M0")], schemas.KNOWN_ACCOUNTS)
    incremental.seed_table(known, dim_dir)
    incremental.empty_fact_table(spark, fact_dir)
    assert incremental.merge_fact_batch(log_rows(spark, range(0, 10)), dim_dir, fact_dir) == 10
    assert incremental.merge_fact_batch(log_rows(spark, range(5, 15)), dim_dir, fact_dir) == 5
    assert incremental.merge_fact_batch(log_rows(spark, range(0, 15)), dim_dir, fact_dir) == 0
    facts = incremental.read_facts(spark, fact_dir)
    assert facts.count() == 15 and facts.select("seq_no").distinct().count() == 15
    dim = incremental.read_table(spark, dim_dir, schemas.DIM_ACCOUNT)
    assert dim.select("Account_Key").distinct().count() == dim.count()
    keys = {r.Account_ID: r.Account_Key for r in dim.collect()}
    assert keys["C1"] == 0 and keys["M0"] == 1
    assert sorted(keys.values()) == list(range(len(keys)))
    ids = {v: k for k, v in keys.items()}
    for r in facts.collect():
        assert r.Sender_Account_Key is None if r.seq_no == 5 else ids[r.Sender_Account_Key] == f"C{r.seq_no % 7}"
        assert ids[r.Receiver_Account_Key] == f"M{r.seq_no % 3}"


def test_account_upsert_rerun_adds_nothing(spark):
    run = new_run_dir(spark, "upsert")
    known = spark.createDataFrame([(0, "C1")], schemas.KNOWN_ACCOUNTS)
    out = incremental.account_key_upsert(known, log_rows(spark, range(10)), f"{run}/dim")
    first = sorted(map(tuple, out.collect()))
    again = incremental.account_key_upsert(known, log_rows(spark, range(10)), f"{run}/dim")
    assert sorted(map(tuple, again.collect())) == first
    assert out.where(~F.col("is_new")).count() == 1
