"""Fast estimates over the whole log: distinct accounts, daily senders, quantiles, heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, stored as one
compact binary value), which merge per partition instead of shuffling the
values; quantiles
use the Greenwald-Khanna summaries of ``percentile_approx``.  Heavy hitters are
counted exactly with partial aggregation, a single pass whose error is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.schemas import STANDARD_TYPES
from paysift.functions.columns import sim_day

# log2 of the sketch's register count: 2^16 registers give a relative standard
# error of about 0.4%, well inside the 2% allowed.
SKETCH_LG_K = 16
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(c) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


def approx_distinct_accounts(txns: DataFrame) -> DataFrame:
    """Estimated distinct senders, receivers and accounts on either side, in one pass."""
    roles = F.explode(F.array(F.struct(F.lit(True).alias("sender"), F.col("nameOrig").alias("id")),
                              F.struct(F.lit(False).alias("sender"), F.col("nameDest").alias("id"))))
    sides = txns.select(roles.alias("r")).select("r.sender", "r.id")
    return sides.agg(
        _distinct_estimate(F.when(F.col("sender"), F.col("id"))).alias("senders_est"),
        _distinct_estimate(F.when(~F.col("sender"), F.col("id"))).alias("receivers_est"),
        _distinct_estimate(F.col("id")).alias("accounts_est"))


def approx_daily_senders(txns: DataFrame) -> DataFrame:
    """Estimated distinct senders per simulated day."""
    return (txns.where(F.col("step").isNotNull() & F.col("nameOrig").isNotNull())
            .groupBy(sim_day("step").alias("day"))
            .agg(_distinct_estimate(F.col("nameOrig")).alias("senders_est")))


def approx_amount_quantiles(records: DataFrame) -> DataFrame:
    """Per standard type: exact record count and approximate p50, p90 and p99 of the amount."""
    a = F.col("amount")
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (records.where(F.col("type").isin(*STANDARD_TYPES) & a.isNotNull() & ~F.isnan(a))
            .groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_receivers_share(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers holding at least ``share`` of all records, with their record counts."""
    per_receiver = (records.groupBy("nameDest").agg(F.count(F.lit(1)).alias("count_est"))
                    .checkpoint(eager=True))
    total = per_receiver.agg(F.sum("count_est")).first()[0] or 0
    return (per_receiver.where(F.col("nameDest").isNotNull()
                               & (F.col("count_est") >= F.lit(share * total)))
            .select(F.col("nameDest").alias("Receiver_ID"), "count_est"))
