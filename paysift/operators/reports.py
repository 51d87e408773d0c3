"""Monitoring reports over the records of the transaction log.

Every report counts each record once (one distinct ``seq_no``), reads only the
columns it needs and is a grouped aggregation with partial (map-side)
aggregation, so a very busy account or type collapses to one partial row per
task before the shuffle.  Top-k reports keep the k best rows per partition
before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import (amount_band, hour_of_day, money_mean, money_sum, percent,
                                       sim_day)
from paysift.schemas import STANDARD_TYPES

def _fraud():
    return F.col("isFraud") == 1


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The k first rows in ``order`` with a 1-based rank (the limit is the feature)."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is cheap.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def type_fraud_rates(records: DataFrame) -> DataFrame:
    """Per stored type spelling: records, frauds, fraud rate, volume and mean amount."""
    return (records.where(F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(_fraud()).alias("fraud_count"),
                 money_sum("amount").alias("volume"), money_mean("amount").alias("avg_amount"))
            .select("type", "tx_count", "fraud_count",
                    percent("fraud_count", "tx_count").alias("fraud_rate"), "volume", "avg_amount"))


def top_senders_by_volume(records: DataFrame, k: int = 100) -> DataFrame:
    """The k senders who sent the most money, with their record counts."""
    per_sender = (records.where(F.col("nameOrig").isNotNull())
                  .groupBy(F.col("nameOrig").alias("Sender_ID"))
                  .agg(money_sum("amount").alias("total_amount"),
                       F.count(F.lit(1)).alias("tx_count")))
    ranked = top_k(per_sender, k, [F.desc("total_amount"), F.asc("Sender_ID")])
    return ranked.select("rank", "Sender_ID", "total_amount", "tx_count")


def top_receivers_by_inflow(records: DataFrame, k: int = 100) -> DataFrame:
    """The k receivers that received the most money, with counts and distinct payers."""
    per_receiver = (records.where(F.col("nameDest").isNotNull())
                    .groupBy(F.col("nameDest").alias("Receiver_ID"))
                    .agg(money_sum("amount").alias("total_amount"),
                         F.count(F.lit(1)).alias("tx_count"),
                         F.countDistinct("nameOrig").alias("distinct_senders")))
    ranked = top_k(per_receiver, k, [F.desc("total_amount"), F.asc("Receiver_ID")])
    return ranked.select("rank", "Receiver_ID", "total_amount", "tx_count", "distinct_senders")


def merchant_inflows(records: DataFrame) -> DataFrame:
    """Per merchant (receiver ID starting with 'M'): payments, payers, money, step range."""
    return (records.where(F.col("nameDest").startswith("M"))
            .groupBy(F.col("nameDest").alias("merchant_id"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.countDistinct("nameOrig").alias("distinct_payers"),
                 money_sum("amount").alias("total_amount"),
                 F.min("step").alias("first_step"), F.max("step").alias("last_step")))


def _account_roles(records: DataFrame) -> DataFrame:
    """One row per (record, role): the sender row and the receiver row of each record.

    ``once`` is false on the receiver row of a self-transfer, so counting rows
    with ``once`` counts each record once per account.
    """
    sender = F.struct(F.col("nameOrig").alias("Account_ID"), F.lit(True).alias("sent"),
                      F.lit(True).alias("once"))
    receiver = F.struct(F.col("nameDest").alias("Account_ID"), F.lit(False).alias("sent"),
                        (F.col("nameOrig").isNull() | (F.col("nameOrig") != F.col("nameDest")))
                        .alias("once"))
    return (records.select("amount", "isFraud", F.explode(F.array(sender, receiver)).alias("r"))
            .select("r.Account_ID", "r.sent", "r.once", "amount", "isFraud")
            .where(F.col("Account_ID").isNotNull()))


def account_activity(records: DataFrame) -> DataFrame:
    """Per account: how often and how much it sent and received, and if it plays both roles."""
    sent, received = F.col("sent"), ~F.col("sent")
    return (_account_roles(records).groupBy("Account_ID")
            .agg(F.count_if(sent).alias("sent_count"), F.count_if(received).alias("received_count"),
                 money_sum(F.when(sent, F.col("amount"))).alias("sent_amount"),
                 money_sum(F.when(received, F.col("amount"))).alias("received_amount"))
            .withColumn("both_roles", (F.col("sent_count") > 0) & (F.col("received_count") > 0)))


def fraud_account_exposure(records: DataFrame) -> DataFrame:
    """Accounts on either side of a fraud record, with fraud counts and amounts by role."""
    sent, received = F.col("sent"), ~F.col("sent")
    return (_account_roles(records).groupBy("Account_ID")
            .agg(F.count_if(sent & _fraud()).alias("fraud_sent"),
                 F.count_if(received & _fraud()).alias("fraud_received"),
                 money_sum(F.when(sent & _fraud(), F.col("amount"))).alias("fraud_amount_sent"),
                 money_sum(F.when(received & _fraud(), F.col("amount"))).alias("fraud_amount_received"),
                 F.count_if(F.col("once")).alias("all_records"))
            .where((F.col("fraud_sent") + F.col("fraud_received")) > 0))


def sender_type_mix(records: DataFrame) -> DataFrame:
    """Per sender: records of each standard type, of other spellings, of null type, and total."""
    t = F.col("type")
    counts = [F.count_if(t == name).alias(name.lower()) for name in STANDARD_TYPES]
    return (records.where(F.col("nameOrig").isNotNull())
            .groupBy(F.col("nameOrig").alias("Sender_ID"))
            .agg(*counts, F.count_if(t.isNotNull() & ~t.isin(*STANDARD_TYPES)).alias("other_type"),
                 F.count_if(t.isNull()).alias("null_type"), F.count(F.lit(1)).alias("total")))


def sender_hourly_bursts(records: DataFrame, k: int = 100) -> DataFrame:
    """The k busiest (sender, step) pairs by record count."""
    pairs = (records.where(F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
             .groupBy(F.col("nameOrig").alias("Sender_ID"), "step")
             .agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("amount_sum")))
    ranked = top_k(pairs, k, [F.desc("tx_count"), F.asc("Sender_ID"), F.asc("step")])
    return ranked.select("rank", "Sender_ID", "step", "tx_count", "amount_sum")


def amount_band_fraud(records: DataFrame) -> DataFrame:
    """Fraud rate and volume by order of magnitude of the amount."""
    a = F.col("amount")
    return (records.where(a.isNotNull() & ~F.isnan(a))
            .groupBy(amount_band(a).alias("band"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(_fraud()).alias("fraud_count"),
                 money_sum(a).alias("volume"))
            .select("band", "tx_count", "fraud_count",
                    percent("fraud_count", "tx_count").alias("fraud_rate"), "volume"))


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, volume and frauds per hourly step (late records under their own step)."""
    return (records.where(F.col("step").isNotNull()).groupBy("step")
            .agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("volume"),
                 F.count_if(_fraud()).alias("fraud_count"))
            .select("step", hour_of_day("step").alias("Hour_of_Day"), "tx_count", "volume",
                    "fraud_count"))


def hour_of_day_profile(records: DataFrame) -> DataFrame:
    """Daily cycle: records, volume, frauds and fraud rate per hour of day."""
    return (records.where(F.col("step").isNotNull())
            .groupBy(hour_of_day("step").alias("Hour_of_Day"))
            .agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("volume"),
                 F.count_if(_fraud()).alias("fraud_count"))
            .withColumn("fraud_rate", percent("fraud_count", "tx_count")))


def daily_totals(records: DataFrame) -> DataFrame:
    """Per simulated day: records, volume, frauds and distinct senders."""
    return (records.where(F.col("step").isNotNull())
            .groupBy(sim_day("step").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("volume"),
                 F.count_if(_fraud()).alias("fraud_count"),
                 F.countDistinct("nameOrig").alias("distinct_senders")))


# Reference SQL (DuckDB) for the reports above, over a view ``txn_log``.
_RECORDS = "r AS (SELECT DISTINCT ON (seq_no) * FROM txn_log)"
_CLEAN = "CASE WHEN NOT isnan({c}) THEN {c} END"
_SUM = "CAST(sum(CAST(" + _CLEAN + " AS DECIMAL(18,2))) AS DOUBLE)"


def _money_sum_sql(c: str = "amount") -> str:
    return "coalesce(" + _SUM.format(c=c) + ", 0.0)"


def _money_mean_sql(c: str = "amount") -> str:
    return _SUM.format(c=c) + " / nullif(count(" + _CLEAN.format(c=c) + "), 0)"


TYPE_FRAUD_RATES_SQL = f"""
WITH {_RECORDS}
SELECT type, count(*) AS tx_count, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       100.0::DOUBLE * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate,
       {_money_sum_sql()} AS volume, {_money_mean_sql()} AS avg_amount
FROM r WHERE type IS NOT NULL GROUP BY type
"""

TOP_SENDERS_BY_VOLUME_SQL = f"""
WITH {_RECORDS},
s AS (SELECT nameOrig AS Sender_ID, {_money_sum_sql()} AS total_amount, count(*) AS tx_count
      FROM r WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT row_number() OVER (ORDER BY total_amount DESC, Sender_ID) AS rank, Sender_ID,
       total_amount, tx_count
FROM s ORDER BY total_amount DESC, Sender_ID LIMIT 100
"""

TOP_RECEIVERS_BY_INFLOW_SQL = f"""
WITH {_RECORDS},
s AS (SELECT nameDest AS Receiver_ID, {_money_sum_sql()} AS total_amount, count(*) AS tx_count,
             count(DISTINCT nameOrig) AS distinct_senders
      FROM r WHERE nameDest IS NOT NULL GROUP BY nameDest)
SELECT row_number() OVER (ORDER BY total_amount DESC, Receiver_ID) AS rank, Receiver_ID,
       total_amount, tx_count, distinct_senders
FROM s ORDER BY total_amount DESC, Receiver_ID LIMIT 100
"""

MERCHANT_INFLOWS_SQL = f"""
WITH {_RECORDS}
SELECT nameDest AS merchant_id, count(*) AS payment_count,
       count(DISTINCT nameOrig) AS distinct_payers, {_money_sum_sql()} AS total_amount,
       min(step) AS first_step, max(step) AS last_step
FROM r WHERE starts_with(nameDest, 'M') GROUP BY nameDest
"""

_ROLES = f"""
{_RECORDS},
roles AS (
  SELECT nameOrig AS Account_ID, true AS sent, true AS once, amount, isFraud FROM r
  UNION ALL
  SELECT nameDest, false, (nameOrig IS NULL OR nameOrig <> nameDest), amount, isFraud FROM r)
"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH {_ROLES},
a AS (SELECT Account_ID, count(*) FILTER (WHERE sent) AS sent_count, count(*) FILTER (WHERE NOT sent) AS received_count,
             {_money_sum_sql("CASE WHEN sent THEN amount END")} AS sent_amount,
             {_money_sum_sql("CASE WHEN NOT sent THEN amount END")} AS received_amount
      FROM roles WHERE Account_ID IS NOT NULL GROUP BY Account_ID)
SELECT *, sent_count > 0 AND received_count > 0 AS both_roles FROM a
"""

FRAUD_ACCOUNT_EXPOSURE_SQL = f"""
WITH {_ROLES},
a AS (SELECT Account_ID, count(*) FILTER (WHERE sent AND isFraud = 1) AS fraud_sent,
             count(*) FILTER (WHERE NOT sent AND isFraud = 1) AS fraud_received,
             {_money_sum_sql("CASE WHEN sent AND isFraud = 1 THEN amount END")} AS fraud_amount_sent,
             {_money_sum_sql("CASE WHEN NOT sent AND isFraud = 1 THEN amount END")}
               AS fraud_amount_received,
             count(*) FILTER (WHERE once) AS all_records
      FROM roles WHERE Account_ID IS NOT NULL GROUP BY Account_ID)
SELECT * FROM a WHERE fraud_sent + fraud_received > 0
"""

SENDER_TYPE_MIX_SQL = f"""
WITH {_RECORDS}
SELECT nameOrig AS Sender_ID,
       count(*) FILTER (WHERE type = 'CASH_OUT') AS cash_out, count(*) FILTER (WHERE type = 'TRANSFER') AS transfer,
       count(*) FILTER (WHERE type = 'PAYMENT') AS payment, count(*) FILTER (WHERE type = 'CASH_IN') AS cash_in,
       count(*) FILTER (WHERE type = 'DEBIT') AS debit,
       count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('CASH_OUT', 'TRANSFER', 'PAYMENT', 'CASH_IN', 'DEBIT'))
         AS other_type,
       count(*) FILTER (WHERE type IS NULL) AS null_type, count(*) AS total
FROM r WHERE nameOrig IS NOT NULL GROUP BY nameOrig
"""

SENDER_HOURLY_BURSTS_SQL = f"""
WITH {_RECORDS},
p AS (SELECT nameOrig AS Sender_ID, step, count(*) AS tx_count, {_money_sum_sql()} AS amount_sum
      FROM r WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig, step)
SELECT row_number() OVER (ORDER BY tx_count DESC, Sender_ID, step) AS rank, Sender_ID, step,
       tx_count, amount_sum
FROM p ORDER BY tx_count DESC, Sender_ID, step LIMIT 100
"""

AMOUNT_BAND_FRAUD_SQL = f"""
WITH {_RECORDS},
g AS (SELECT *, floor(log10(amount)) AS guess FROM r WHERE amount IS NOT NULL AND NOT isnan(amount)),
b AS (SELECT *, CAST(CASE WHEN amount < 1 THEN -1
                          WHEN pow(10.0, guess + 1) <= amount THEN guess + 1
                          WHEN pow(10.0, guess) > amount THEN guess - 1
                          ELSE guess END AS INTEGER) AS band FROM g)
SELECT band, count(*) AS tx_count, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       100.0::DOUBLE * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate, {_money_sum_sql()} AS volume
FROM b GROUP BY band
"""

HOURLY_VOLUME_SQL = f"""
WITH {_RECORDS}
SELECT step, CAST(((step % 24) + 24) % 24 AS BIGINT) AS Hour_of_Day, count(*) AS tx_count,
       {_money_sum_sql()} AS volume, count(*) FILTER (WHERE isFraud = 1) AS fraud_count
FROM r WHERE step IS NOT NULL GROUP BY step
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_RECORDS}
SELECT CAST(((step % 24) + 24) % 24 AS BIGINT) AS Hour_of_Day, count(*) AS tx_count,
       {_money_sum_sql()} AS volume, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       100.0::DOUBLE * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM r WHERE step IS NOT NULL GROUP BY 1
"""

DAILY_TOTALS_SQL = f"""
WITH {_RECORDS}
SELECT CAST(floor((step - 1) / 24) + 1 AS BIGINT) AS day, count(*) AS tx_count,
       {_money_sum_sql()} AS volume, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       count(DISTINCT nameOrig) AS distinct_senders
FROM r WHERE step IS NOT NULL GROUP BY 1
"""
