"""Where money goes after a payment: stolen money, cash-outs, busy senders and collecting receivers.

All of these look along time, so each works on records (one row per ``seq_no``)
with a non-null step.  Accounts compare exactly: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import money_sum, money_sum_exact, nan_to_null, sim_day
from paysift.session import new_run_dir

VELOCITY_STEPS = 24
CASH_OUT_STEPS = 24


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fraud_money_trail(records: DataFrame) -> DataFrame:
    """Every account that fraud money can have reached, the first step it could, and whether directly.

    A fraud reaches its receiver; a transfer passes on what its sender held by then,
    within one step in any order.  Each round follows only the accounts that were
    reached for the first time, or earlier than known, in the round before, so the
    work shrinks and cycles end.  Transfers are first reduced to one per pair of accounts and step.
    """
    timed = records.where(F.col("step").isNotNull() & F.col("nameDest").isNotNull())
    frauds = timed.where(F.col("isFraud") == 1).groupBy(F.col("nameDest").alias("Account_ID")).agg(
        F.min("step").alias("first_step"))
    direct = _stored(frauds, "direct_receivers")
    transfers = _stored(timed.where((F.col("type") == "TRANSFER") & F.col("nameOrig").isNotNull()
                                    & (F.col("nameOrig") != F.col("nameDest")))
                        .select("nameOrig", "nameDest", "step").distinct(), "transfers")
    reached = frontier = direct
    while not frontier.isEmpty():
        passed = (transfers.join(frontier, (F.col("nameOrig") == F.col("Account_ID")) & (F.col("step") >= F.col("first_step")))
                  .groupBy("nameDest").agg(F.min("step").alias("new_step")))
        # Kept in full each round: one row per reached account.
        after = _stored(reached.join(passed, F.col("Account_ID") == F.col("nameDest"), "full").select(
            F.coalesce("Account_ID", "nameDest").alias("Account_ID"),
            F.least("first_step", "new_step").alias("first_step"),
            F.coalesce(F.col("new_step") < F.col("first_step"), F.col("first_step").isNull()).alias("changed")), "reached")
        reached, frontier = after.drop("changed"), after.where("changed").drop("changed")
    marks = direct.select("Account_ID", F.lit(True).alias("direct"))
    return reached.join(marks, "Account_ID", "left").select(
        "Account_ID", "first_step", F.coalesce("direct", F.lit(False)).alias("direct"))


def transfer_cash_out_chains(records: DataFrame, within: int = CASH_OUT_STEPS) -> DataFrame:
    """Transfers whose receiver cashes out at most ``within`` steps later, with the first such cash-out.

    Transfers and cash-outs of an account lie in one order, and the next cash-out is
    carried back along it; no pairs are made.  An account's time is cut into periods of
    ``within`` steps, so a busy account is spread over many tasks: a transfer's cash-out
    lies in its own period or is the first of the next one.
    """
    timed = records.where(F.col("step").isNotNull())
    transfer = F.col("type") == "TRANSFER"
    account = F.when(transfer, F.col("nameDest")).otherwise(F.col("nameOrig"))
    cash_out = F.when(~transfer, F.struct("step", "seq_no", nan_to_null("amount").alias("amount")))
    events = timed.where(F.col("type").isin("TRANSFER", "CASH_OUT")).select(
        "seq_no", "step", account.alias("Account_ID"), nan_to_null("amount").alias("amount"), "isFraud",
        F.floor(F.col("step") / within).alias("period"), cash_out.alias("out")).where("Account_ID is not null")
    events = _stored(events, "chain_events")
    following = events.where("out is not null").groupBy("Account_ID", (F.col("period") - 1).alias("period")).agg(
        F.min("out").alias("later"))
    # From the latest event back: a frame that only grows is read once, however many events a period has.
    ahead = (Window.partitionBy("Account_ID", "period").orderBy(F.desc("step"), F.desc("seq_no"))
             .rowsBetween(Window.unboundedPreceding, -1))
    chained = (events.withColumn("next", F.last("out", ignorenulls=True).over(ahead)).where("out is null")
               .join(following, ["Account_ID", "period"], "left").withColumn("next", F.coalesce("next", "later")))
    delay = F.col("next.step") - F.col("step")
    return chained.where(delay <= within).select(
        "seq_no", "Account_ID", "amount", "isFraud", F.col("next.seq_no").alias("cash_out_seq_no"),
        F.col("next.amount").alias("cash_out_amount"), delay.alias("delay"))


def sender_velocity(records: DataFrame, steps: int = VELOCITY_STEPS) -> DataFrame:
    """Per sender and step with records: transactions and amount of the last ``steps`` steps, this one included.

    Records are first added up per sender and step, which leaves at most one row per
    hour even of the busiest sender, and only then meet in a window.
    """
    hourly = (records.where(F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
              .groupBy(F.col("nameOrig").alias("Sender_ID"), "step")
              .agg(F.count(F.lit(1)).alias("n"), money_sum_exact("amount").alias("sum")))
    trailing = Window.partitionBy("Sender_ID").orderBy("step").rangeBetween(-(steps - 1), Window.currentRow)
    return hourly.select("Sender_ID", "step", F.sum("n").over(trailing).alias(f"tx_count_{steps}"),
                         F.coalesce(F.sum("sum").over(trailing).cast("double"), F.lit(0.0)).alias(f"amount_{steps}"))


def receiver_fan_in(records: DataFrame) -> DataFrame:
    """Per receiver and simulated day: distinct senders and money received."""
    return (records.where(F.col("nameDest").isNotNull() & F.col("step").isNotNull())
            .groupBy(F.col("nameDest").alias("Receiver_ID"), sim_day("step").alias("day"))
            .agg(F.count_distinct("nameOrig").alias("distinct_senders"), money_sum("amount").alias("amount_received")))


def fraud_rule_backtest(records: DataFrame) -> DataFrame:
    """The switch's own fraud flag against the label: four counts per stored type spelling."""
    labelled = records.where(F.col("isFraud").isin(0, 1) & F.col("isFlaggedFraud").isin(0, 1))
    cells = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    counts = labelled.groupBy("type").agg(*[
        F.count_if((F.col("isFraud") == a) & (F.col("isFlaggedFraud") == p)).alias(f"n{a}{p}") for a, p in cells])
    return counts.select("type", F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n{a}{p}").alias("count")) for a, p in cells])))


_RECORDS = """r AS (SELECT DISTINCT ON (seq_no) * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM txn_log)"""

FRAUD_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE {_RECORDS},
t AS (SELECT DISTINCT nameOrig, nameDest, step FROM r
      WHERE type = 'TRANSFER' AND step IS NOT NULL AND nameDest IS NOT NULL AND nameOrig IS NOT NULL),
f AS (SELECT DISTINCT nameDest AS a, step AS s FROM r WHERE isFraud = 1 AND step IS NOT NULL AND nameDest IS NOT NULL),
w(a, s) AS (SELECT a, s FROM f UNION SELECT t.nameDest, t.step FROM w JOIN t ON t.nameOrig = w.a AND t.step >= w.s)
SELECT a AS Account_ID, min(s) AS first_step, a IN (SELECT a FROM f) AS direct FROM w GROUP BY a
"""

TRANSFER_CASH_OUT_CHAINS_SQL = f"""
WITH {_RECORDS},
p AS (SELECT t.seq_no, t.nameDest AS Account_ID, t.amount, t.isFraud, c.seq_no AS cash_out_seq_no,
             c.amount AS cash_out_amount, c.step - t.step AS delay,
             row_number() OVER (PARTITION BY t.seq_no ORDER BY c.step, c.seq_no) AS k
      FROM r t JOIN r c ON t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.nameOrig = t.nameDest
                       AND (c.step, c.seq_no) > (t.step, t.seq_no))
SELECT * EXCLUDE (k) FROM p WHERE k = 1 AND delay <= 24
"""

SENDER_VELOCITY_SQL = f"""
WITH {_RECORDS},
h AS (SELECT nameOrig AS Sender_ID, step, count(*) AS n, sum(CAST(amount AS DECIMAL(18,2))) AS v
      FROM r WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY ALL)
SELECT a.Sender_ID, a.step, CAST(sum(b.n) AS BIGINT) AS tx_count_24, coalesce(CAST(sum(b.v) AS DOUBLE), 0) AS amount_24
FROM h a JOIN h b ON a.Sender_ID = b.Sender_ID AND b.step BETWEEN a.step - 23 AND a.step GROUP BY ALL
"""

RECEIVER_FAN_IN_SQL = f"""
WITH {_RECORDS}
SELECT nameDest AS Receiver_ID, CAST(floor((step - 1) / 24) + 1 AS BIGINT) AS day,
       count(DISTINCT nameOrig) AS distinct_senders, coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS amount_received
FROM r WHERE nameDest IS NOT NULL AND step IS NOT NULL GROUP BY ALL
"""

FRAUD_RULE_BACKTEST_SQL = f"""
WITH {_RECORDS}, l AS (SELECT * FROM r WHERE isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1)),
c AS (SELECT * FROM (SELECT DISTINCT type FROM l), (VALUES (0), (1)) x(actual), (VALUES (0), (1)) y(predicted))
SELECT type, actual, predicted, (SELECT count(*) FROM l WHERE l.type IS NOT DISTINCT FROM c.type AND isFraud = actual
                                  AND isFlaggedFraud = predicted) AS count FROM c
"""
