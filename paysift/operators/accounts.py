"""Accounts across feeds: what each spelling of an ID means, and a statement for every account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import MONEY_DECIMAL, canonical_type, nan_to_null

# Full-width characters and the ASCII characters that they stand for.
WIDE, NARROW = "".join(map(chr, range(0xFF01, 0xFF5F))), "".join(map(chr, range(0x21, 0x7F)))
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OUTER_SPACE = " \t\r\n　"
# An account with more rows than this is cut into blocks of about so many.
BLOCK = 1_000_000


def clean_account(c: str | Column) -> Column:
    """An account ID in half-width capitals without outer space; cleaning it again changes nothing."""
    narrow = F.translate(F.col(c) if isinstance(c, str) else c, WIDE, NARROW)
    return F.translate(F.btrim(narrow, F.lit(OUTER_SPACE)), LOWER, UPPER)


def block_bounds(rows: DataFrame, block: int) -> DataFrame | None:
    """Sequence numbers that cut each account of more than ``block`` rows into even blocks; None without such accounts.

    There are at most rows / ``block`` of these accounts, so the result is small.
    """
    busy = rows.groupBy("Account_ID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).collect()
    if not busy:
        return None
    blocks = -(-max(r.n for r in busy) // block)
    names = rows.sparkSession.createDataFrame([(r.Account_ID,) for r in busy], "Account_ID string")
    cuts = F.percentile_approx("seq_no", [i / blocks for i in range(1, blocks)])
    found = rows.join(F.broadcast(names), "Account_ID").groupBy("Account_ID").agg(cuts.alias("bounds"))
    return rows.sparkSession.createDataFrame(found.collect(), found.schema)


def account_statements(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every payment out of and into each account in order of arrival, with running totals.

    A cash-in moves money from the receiver column's account to the sender column's.
    Rows are numbered and added up within an account.  A very busy one is cut into blocks,
    each of which starts from the totals of the earlier ones, and so is spread over many
    tasks.  Rows are dealt out by ranges of accounts, ready to be stored in that order.
    """
    cash_in = F.coalesce(canonical_type("type") == "CASH_IN", F.lit(False))

    def side(name: str, other: str, balance: str, paid: Column) -> Column:
        return F.struct(F.col(name).alias("Account_ID"), F.when(paid, "in").otherwise("out").alias("direction"),
                        F.col(other).alias("counterparty"), nan_to_null(balance).alias("balance"))

    both = F.array(side("nameOrig", "nameDest", "newbalanceOrig", cash_in),
                   side("nameDest", "nameOrig", "newbalanceDest", ~cash_in))
    rows = (records.where(F.col("seq_no").isNotNull())
            .select("seq_no", "step", nan_to_null("amount").alias("amount"), F.explode(both).alias("side"))
            .select("side.*", "seq_no", "step", "amount").where(F.col("Account_ID").isNotNull()))
    money = {d: F.when(F.col("direction") == d, F.col("amount").cast(MONEY_DECIMAL)) for d in ("in", "out")}
    sums = ("n", *money)
    bounds, part = block_bounds(rows, block), ["Account_ID"]
    if bounds is not None:
        part.append("block")
        passed = F.size(F.filter("bounds", lambda b: b < F.col("seq_no")))
        placed = rows.join(F.broadcast(bounds), "Account_ID", "left")
        rows = placed.withColumn("block", F.when(F.col("bounds").isNull(), 0).otherwise(passed)).drop("bounds")
        earlier = Window.partitionBy("Account_ID").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        # One row per block of the busy accounts.
        before = (placed.where(F.col("bounds").isNotNull()).groupBy("Account_ID", passed.alias("block"))
                  .agg(F.count(F.lit(1)).alias("n"), *(F.sum(money[d]).alias(d) for d in money))
                  .select("Account_ID", "block", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in sums)))
    # Of a payment to oneself, the side that pays comes first.
    order = Window.partitionBy(*part).orderBy("seq_no", F.desc("direction"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = rows.repartitionByRange(*part).withColumns(
        {"n_here": F.row_number().over(order), **{f"{d}_here": F.sum(money[d]).over(so_far) for d in money}})
    if bounds is not None:
        here = here.join(F.broadcast(before), part, "left")

    def total(c: str) -> Column:
        parts = [f"{c}_here"] if bounds is None else [f"{c}_before", f"{c}_here"]
        return sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))

    return here.select(
        "Account_ID", total("n").cast("bigint").alias("entry_no"), "seq_no", "step", "direction", "counterparty", "amount",
        *(total(d).cast("double").alias(f"total_{d}") for d in money), "balance")


ACCOUNT_STATEMENTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq_no) *, coalesce(upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'CASH_IN', false)
             AS cash_in FROM txn_log),
sides AS (
  SELECT nameOrig AS Account_ID, seq_no, step, CASE WHEN cash_in THEN 'in' ELSE 'out' END AS direction,
         nameDest AS counterparty, amount, newbalanceOrig AS balance FROM r
  UNION ALL
  SELECT nameDest, seq_no, step, CASE WHEN cash_in THEN 'out' ELSE 'in' END, nameOrig, amount, newbalanceDest FROM r),
clean AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount,
                            CASE WHEN NOT isnan(balance) THEN balance END AS balance)
          FROM sides WHERE Account_ID IS NOT NULL)
SELECT Account_ID, row_number() OVER w AS entry_no, seq_no, step, direction, counterparty, amount,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE direction = 'in') OVER w, 0) AS DOUBLE) AS total_in,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE direction = 'out') OVER w, 0) AS DOUBLE) AS total_out,
       balance
FROM clean
WINDOW w AS (PARTITION BY Account_ID ORDER BY seq_no, direction DESC ROWS UNBOUNDED PRECEDING)
"""
