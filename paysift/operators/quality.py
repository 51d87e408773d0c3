"""Data-quality checks on the transaction log, run before the warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import canonical_type, has_padding, is_standard_type
from paysift.operators.records import distinct_records, late_records
from paysift.schemas import MONEY_COLUMNS

RECORD_CHECKS = (
    "null_step", "null_type", "nonstandard_type", "null_amount", "zero_amount",
    "negative_amount", "null_sender", "null_receiver", "self_transfer", "padded_account",
    "null_label",
)


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def log_quality_report(txns: DataFrame) -> DataFrame:
    """One row per check with the number of rows or records it flags."""
    records = distinct_records(txns)
    t, a = F.col("type"), F.col("amount")
    orig, dest = F.col("nameOrig"), F.col("nameDest")
    conditions = {
        "null_step": F.col("step").isNull(),
        "null_type": t.isNull(),
        "nonstandard_type": t.isNotNull() & ~is_standard_type(t),
        "null_amount": a.isNull() | F.isnan(a),
        "zero_amount": a == 0,
        "negative_amount": a < 0,
        "null_sender": orig.isNull(),
        "null_receiver": dest.isNull(),
        "self_transfer": orig == dest,
        "padded_account": has_padding(orig) | has_padding(dest),
        "null_label": F.col("isFraud").isNull(),
    }
    # Two scalar counts; everything per record comes from one aggregation.
    rows = txns.count()
    late = late_records(records).count()
    per_record = records.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()])
    per_record = (per_record.withColumn("rows", F.lit(rows))
                  .withColumn("duplicate_rows", F.lit(rows) - F.col("records"))
                  .withColumn("late_record", F.lit(late)))
    names = ("rows", "records", "duplicate_rows") + RECORD_CHECKS + ("late_record",)
    return per_record.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("count")) for n in names])))


def raw_type_spellings(records: DataFrame) -> DataFrame:
    """Every stored type spelling with its canonical form, whether it is standard, and its count."""
    return (records.where(F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("type", canonical_type("type").alias("canonical"),
                    is_standard_type("type").alias("is_standard"), "count"))


def audit_condition():
    """Records the balance audit looks at: standard type, amount and balances all finite."""
    eligible = is_standard_type("type")
    for c in MONEY_COLUMNS:
        eligible = eligible & _finite(c)
    return eligible


def drain_condition(tolerance: float = 0.005):
    """A transfer or cash-out whose amount is the sender's whole balance, leaving zero."""
    return (F.col("type").isin("TRANSFER", "CASH_OUT") & _finite("amount") & _finite("oldbalanceOrg")
            & _finite("newbalanceOrig") & (F.col("amount") > 0)
            & (F.abs(F.col("amount") - F.col("oldbalanceOrg")) <= tolerance)
            & (F.col("newbalanceOrig") == 0))


def balance_mismatch_audit(records: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Records whose balances do not move by the amount paid."""
    cash_in = F.col("type") == "CASH_IN"
    amount = F.col("amount")
    error_orig = F.when(cash_in, F.col("newbalanceOrig") - F.col("oldbalanceOrg") - amount).otherwise(
        F.col("newbalanceOrig") - F.col("oldbalanceOrg") + amount)
    error_dest = (F.when(F.col("nameDest").startswith("M"), F.lit(None).cast("double"))
                  .when(cash_in, F.col("newbalanceDest") - F.col("oldbalanceDest") + amount)
                  .otherwise(F.col("newbalanceDest") - F.col("oldbalanceDest") - amount))
    audited = (records.where(audit_condition())
               .select("seq_no", "type", "amount", error_orig.alias("error_orig"),
                       error_dest.alias("error_dest")))
    return audited.where((F.abs("error_orig") > tolerance)
                         | F.coalesce(F.abs("error_dest") > tolerance, F.lit(False)))


def balance_drain_events(records: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Transfers and cash-outs that empty the sender's whole balance."""
    return records.where(drain_condition(tolerance)).select("seq_no", "step", "type", "nameOrig", "nameDest", "amount",
                                        "isFraud")


_RECORDS = "r AS (SELECT DISTINCT ON (seq_no) * FROM txn_log)"

LOG_QUALITY_REPORT_SQL = f"""
WITH {_RECORDS},
lr AS (SELECT seq_no, step,
              max(step) OVER (ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp
       FROM r),
c AS (SELECT
  (SELECT count(*) FROM txn_log) AS "rows",
  count(*) AS records,
  count(*) FILTER (WHERE step IS NULL) AS null_step,
  count(*) FILTER (WHERE type IS NULL) AS null_type,
  count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('CASH_OUT', 'TRANSFER', 'PAYMENT', 'CASH_IN', 'DEBIT'))
    AS nonstandard_type,
  count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount,
  count(*) FILTER (WHERE amount = 0) AS zero_amount,
  count(*) FILTER (WHERE amount < 0) AS negative_amount,
  count(*) FILTER (WHERE nameOrig IS NULL) AS null_sender,
  count(*) FILTER (WHERE nameDest IS NULL) AS null_receiver,
  count(*) FILTER (WHERE nameOrig = nameDest) AS self_transfer,
  count(*) FILTER (WHERE regexp_matches(nameOrig, '^\\s|\\s$') OR regexp_matches(nameDest, '^\\s|\\s$'))
    AS padded_account,
  count(*) FILTER (WHERE isFraud IS NULL) AS null_label,
  (SELECT count(*) FILTER (WHERE step IS NOT NULL AND mp > step) FROM lr) AS late_record
  FROM r)
SELECT "check", CAST("count" AS BIGINT) AS "count" FROM (
  UNPIVOT (SELECT *, "rows" - records AS duplicate_rows FROM c)
  ON "rows", records, duplicate_rows, null_step, null_type, nonstandard_type, null_amount,
     zero_amount, negative_amount, null_sender, null_receiver, self_transfer, padded_account,
     null_label, late_record
  INTO NAME "check" VALUE "count")
"""

RAW_TYPE_SPELLINGS_SQL = f"""
WITH {_RECORDS}
SELECT type, upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS canonical,
       type IN ('CASH_OUT', 'TRANSFER', 'PAYMENT', 'CASH_IN', 'DEBIT') AS is_standard,
       count(*) AS count
FROM r WHERE type IS NOT NULL GROUP BY type
"""

_FINITE_ALL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MONEY_COLUMNS)

BALANCE_MISMATCH_AUDIT_SQL = f"""
WITH {_RECORDS},
a AS (SELECT seq_no, type, amount,
             CASE WHEN type = 'CASH_IN' THEN newbalanceOrig - oldbalanceOrg - amount
                  ELSE newbalanceOrig - oldbalanceOrg + amount END AS error_orig,
             CASE WHEN starts_with(nameDest, 'M') THEN NULL
                  WHEN type = 'CASH_IN' THEN newbalanceDest - oldbalanceDest + amount
                  ELSE newbalanceDest - oldbalanceDest - amount END AS error_dest
      FROM r
      WHERE type IN ('CASH_OUT', 'TRANSFER', 'PAYMENT', 'CASH_IN', 'DEBIT') AND {_FINITE_ALL})
SELECT * FROM a WHERE abs(error_orig) > 0.005 OR coalesce(abs(error_dest) > 0.005, false)
"""

BALANCE_DRAIN_EVENTS_SQL = f"""
WITH {_RECORDS}
SELECT seq_no, step, type, nameOrig, nameDest, amount, isFraud FROM r
WHERE type IN ('TRANSFER', 'CASH_OUT')
  AND amount IS NOT NULL AND NOT isnan(amount)
  AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
  AND amount > 0 AND abs(amount - oldbalanceOrg) <= 0.005 AND newbalanceOrig = 0
"""
