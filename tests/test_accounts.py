"""Account statements and the master list, on made-up payments and on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from paysift import schemas
from paysift.operators import accounts
from paysift.plans import accounts as jobs


def log(spark, *rows):
    """Records from (seq_no, type, amount, sender, receiver); balances are the sequence number and its negative."""
    return spark.createDataFrame([(n, 1, t, a, o, 0.0, float(n), d, 0.0, float(-n), 0, 0) for n, t, a, o, d in rows],
                                 schemas.TXN_LOG)


def test_running_totals_cross_blocks(spark):
    rows = log(spark, (1, "PAYMENT", 1.5, "A", "M"), (2, " cash_in", 4.0, "A", "B"), (7, "TRANSFER", 2.0, "A", "A"),
               (9, None, float("nan"), "A", None), (12, "DEBIT", 0.1, "B", "A"))
    want = [("A", 1, 1, "out", "M", 1.5, 0.0, 1.5, 1.0), ("A", 2, 2, "in", "B", 4.0, 4.0, 1.5, 2.0),
            ("A", 3, 7, "out", "A", 2.0, 4.0, 3.5, 7.0), ("A", 4, 7, "in", "A", 2.0, 6.0, 3.5, -7.0),
            ("A", 5, 9, "out", None, None, 6.0, 3.5, 9.0), ("A", 6, 12, "in", "B", 0.1, 6.1, 3.5, -12.0)]
    for block in (1, 5, 1000):
        found = accounts.account_statements(rows, block).where("Account_ID = 'A'").drop("step").orderBy("entry_no")
        assert [tuple(r) for r in found.collect()] == want


def test_busy_accounts_have_even_blocks_and_rows_move_once(spark):
    rows = spark.range(100).select(F.lit("A").alias("Account_ID"), (F.col("id") * 10**12).alias("seq_no"))
    bounds = accounts.block_bounds(rows, 30).first().bounds
    assert [n // 10**12 for n in bounds] == [24, 49, 74] and accounts.block_bounds(rows, 100) is None
    quiet = accounts.account_statements(log(spark, (1, "PAYMENT", 1.0, "A", "M"), (10**12, "PAYMENT", 2.0, "A", "M")))
    plan = quiet._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan


def test_one_statement_is_read_from_the_table(spark, tmp_path):
    jobs.write_statements(log(spark, (1, "PAYMENT", 1.0, "A", "M"), (2, "PAYMENT", 2.0, "B", "M")), str(tmp_path))
    assert [(r.seq_no, r.total_in) for r in jobs.read_statement(spark, str(tmp_path), "M").collect()] == [(1, 1.0), (2, 3.0)]


def test_statements_equal_the_reference_sql(spark, data_root):
    assert_same_rows(jobs.account_statements(spark, f"{data_root}/sf0.001"), accounts.ACCOUNT_STATEMENTS_SQL, f"{data_root}/sf0.001")


def test_master_list_keeps_known_keys(spark):
    known = spark.createDataFrame([(4, "C1"), (2, "c1 "), (9, "C2")], "Account_Key bigint, Account_ID string")
    raw = spark.createDataFrame([(x,) for x in ("Ｃ1", "C1", "　c3\t", "C3", "C4\n", " ", "", None, "é")],
                                "raw_id string")
    rows = {r.raw_id: r for r in jobs.master_list(known, raw).collect()}
    assert {k: (r.Account_ID, r.Account_Key) for k, r in rows.items() if not r.is_new} == {
        "Ｃ1": ("C1", 2), "C1": ("C1", 2), "c1 ": ("C1", 2), "C2": ("C2", 9)}
    new = {r.Account_ID: r.Account_Key for r in rows.values() if r.is_new}
    assert set(new) == {"C3", "C4", "é"} and sorted(new.values()) == [10, 11, 12]
    assert rows["C3"].Account_Key == rows["　c3\t"].Account_Key


def test_master_list_covers_all_feeds(spark, data_root):
    rows = jobs.account_master(spark, f"{data_root}/sf0.001").toPandas()
    assert rows["raw_id"].is_unique
    pairs = rows[["Account_ID", "Account_Key"]].drop_duplicates()
    assert pairs["Account_ID"].is_unique and pairs["Account_Key"].is_unique
    fresh = sorted(rows.loc[rows["is_new"], "Account_Key"].unique())
    top = rows.loc[~rows["is_new"], "Account_Key"].max()
    assert fresh == list(range(top + 1, top + 1 + len(fresh)))
