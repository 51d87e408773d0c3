"""Records of the transaction log: redelivered copies, arrival order, late rows.

The payment switch sometimes delivers a record twice; copies share ``seq_no``
and are identical, so one record is one distinct ``seq_no``.  ``seq_no`` grows
with arrival, which makes it the order of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import nan_to_null
from paysift.operators.numbering import dense_index
from paysift.schemas import MONEY_COLUMNS

# Rows per bucket of consecutive records when a running value is carried
# along the arrival order (see ``late_records``).
ORDER_BUCKET_ROWS = 1 << 22

def distinct_records(txns: DataFrame) -> DataFrame:
    """One row per distinct ``seq_no``; columns unchanged (NaN stays NaN)."""
    return txns.dropDuplicates(["seq_no"])


def clean_money(df: DataFrame) -> DataFrame:
    """NaN in the amount and the four balances becomes null."""
    return df.select(*[nan_to_null(c).alias(c) if c in MONEY_COLUMNS else F.col(c)
                       for c in df.columns])


def duplicate_deliveries(txns: DataFrame) -> DataFrame:
    """``seq_no`` delivered more than once, with the number of copies."""
    return (txns.groupBy("seq_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def with_prior_max(numbered: DataFrame, order_col: str, value_col: str, out_col: str,
                   bucket_rows: int = ORDER_BUCKET_ROWS) -> DataFrame:
    """Add the largest non-null ``value_col`` among rows with a lower ``order_col``.

    ``order_col`` must be a dense 0-based position.  Rows are cut into buckets
    of consecutive positions: a window inside each bucket carries the running
    maximum, and the exclusive running maximum of the bucket maxima (one row
    per bucket, a small table) covers everything before the bucket.
    """
    bucketed = numbered.withColumn("_pm_bucket", F.floor(F.col(order_col) / F.lit(bucket_rows)))
    inside = Window.partitionBy("_pm_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    bucket_max = bucketed.groupBy("_pm_bucket").agg(F.max(value_col).alias("_pm_bmax"))
    # One row per bucket of millions of rows: small enough for one task.
    earlier = Window.orderBy("_pm_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("_pm_bucket", F.max("_pm_bmax").over(earlier).alias("_pm_before"))
    return (bucketed.withColumn("_pm_inside", F.max(value_col).over(inside))
            .join(F.broadcast(prefix), "_pm_bucket")
            .withColumn(out_col, F.greatest("_pm_inside", "_pm_before"))
            .drop("_pm_bucket", "_pm_inside", "_pm_before"))


def late_records(records: DataFrame) -> DataFrame:
    """Records whose step is below a step already received (by ``seq_no`` order).

    Returns seq_no, step, max_prior_step and lateness (at least 1).  Records
    with a null step are never late and do not raise ``max_prior_step``.
    """
    numbered = dense_index(records.select("seq_no", "step"), ["seq_no"], "_arrival")
    prior = with_prior_max(numbered, "_arrival", "step", "max_prior_step")
    return (prior.where(F.col("step").isNotNull() & (F.col("max_prior_step") > F.col("step")))
            .select("seq_no", "step", "max_prior_step",
                    (F.col("max_prior_step") - F.col("step")).alias("lateness")))


DEDUP_LOG_SQL = """
SELECT DISTINCT ON (seq_no) * FROM txn_log ORDER BY seq_no
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT seq_no, count(*) AS copies FROM txn_log GROUP BY seq_no HAVING count(*) > 1
"""

LATE_ROWS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq_no) seq_no, step FROM txn_log ORDER BY seq_no),
p AS (SELECT seq_no, step,
             max(step) OVER (ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_prior_step
      FROM r)
SELECT seq_no, step, max_prior_step, max_prior_step - step AS lateness
FROM p WHERE step IS NOT NULL AND max_prior_step > step
"""

# Records with NaN money as null (CTE r) numbered by seq_no (CTE n), for reference SQL.
NUMBERED_RECORDS_CTE = """
r AS (SELECT DISTINCT ON (seq_no) seq_no, step, type,
             CASE WHEN NOT isnan(amount) THEN amount END AS amount, nameOrig,
             CASE WHEN NOT isnan(oldbalanceOrg) THEN oldbalanceOrg END AS oldbalanceOrg,
             CASE WHEN NOT isnan(newbalanceOrig) THEN newbalanceOrig END AS newbalanceOrig,
             nameDest,
             CASE WHEN NOT isnan(oldbalanceDest) THEN oldbalanceDest END AS oldbalanceDest,
             CASE WHEN NOT isnan(newbalanceDest) THEN newbalanceDest END AS newbalanceDest,
             isFraud
      FROM txn_log),
n AS (SELECT *, row_number() OVER (ORDER BY seq_no) - 1 AS Transaction_ID FROM r)
"""
