"""Lookup joins that stay balanced when one key holds a large share of the rows.

A fact table joined to a dimension by account sends every row of the bulk
payer to one task.  Here the few hot keys (their number is bounded by the
threshold that defines them) are served from a broadcast table, and the rows
carrying them get a salt so that the remaining shuffle join spreads them
evenly and matches them with nothing.  Cold keys take the ordinary shuffle
join.  Null keys are treated like a hot key, so a null member of a dimension
is found with null-safe equality and null-key rows never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows, or at least
# HOT_ROWS rows, whichever is lower: no cold key sends more than HOT_ROWS rows
# to one task.  At most max(1 / HOT_SHARE, rows / HOT_ROWS) keys can qualify
# (two thousand, or a hundred thousand at a trillion rows), which bounds the
# broadcast table.
HOT_SHARE = 1.0 / 2000
HOT_ROWS = 10_000_000


def hot_keys(df: DataFrame, key: str, total_rows: int | None = None,
             share: float = HOT_SHARE, count_col: str | None = None) -> DataFrame:
    """Keys whose row count reaches ``share`` of all rows (one column, ``key``).

    ``count_col`` names an existing per-key count; otherwise ``df`` holds one
    row per use and is counted here with partial aggregation.
    """
    if count_col is None:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_hk_n"))
        count_col = "_hk_n"
    else:
        counted = df.select(key, F.col(count_col))
    if total_rows is None:
        total_rows = counted.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(2, min(int(total_rows * share), HOT_ROWS))
    return counted.where(F.col(count_col) >= threshold).select(key)


def skew_safe_lookup(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                     values: Sequence[tuple[str, str]], hot: DataFrame,
                     salt_source: str | Column | None = None) -> DataFrame:
    """Left join adding ``right`` columns to ``left`` on null-safe key equality.

    ``values`` lists (right column, output name) pairs.  ``hot`` holds the hot
    key values in its first column; it must be small (see
    ``hot_keys``).  ``right`` must have at most one row per key.
    ``salt_source``, whose values should be mostly distinct, spreads the rows of hot
    keys over all tasks.
    """
    salt_expr = (F.xxhash64(F.col(salt_source) if isinstance(salt_source, str) else salt_source)
                 if salt_source is not None else F.xxhash64(*[F.col(c) for c in left.columns]))
    wanted = hot.select(F.col(hot.columns[0]).alias("_sk_want"))
    # Hot keys and the null key (a dimension's null member) are served from the broadcast side.
    hot_match = right.join(F.broadcast(wanted), F.col(right_key) == F.col("_sk_want"), "left_semi")
    hot_rows = (hot_match.unionByName(right.where(F.col(right_key).isNull()))
                .select(F.col(right_key).alias("_sk_hkey"), F.lit(True).alias("_sk_hot"),
                        *[F.col(src).alias(f"_sk_h_{i}") for i, (src, _) in enumerate(values)]))
    marked = left.join(F.broadcast(hot_rows), F.col(left_key).eqNullSafe(F.col("_sk_hkey")), "left")
    spread = F.col("_sk_hot").isNotNull() | F.col(left_key).isNull()
    marked = marked.withColumn(
        "_sk_salt", F.when(spread, salt_expr).otherwise(F.lit(0)))
    # The dimension side's salt is always 0.  It is written as an expression of the
    # key that the optimizer cannot reduce to a literal, so that it stays a join key
    # and the shuffle hashes on (key, salt).
    cold_salt = F.pmod(F.xxhash64(right_key), F.lit(1))
    cold = right.select(F.col(right_key).alias("_sk_ckey"), cold_salt.alias("_sk_csalt"),
                        *[F.col(src).alias(f"_sk_c_{i}") for i, (src, _) in enumerate(values)])
    # One row per key, spread evenly: hashed in memory, so that the many rows of ``left`` need no sort.
    joined = marked.join(
        cold.hint("shuffle_hash"), (F.col(left_key) == F.col("_sk_ckey")) & (F.col("_sk_salt") == F.col("_sk_csalt")), "left")
    out = joined
    for i, (_, name) in enumerate(values):
        out = out.withColumn(name, F.coalesce(F.col(f"_sk_h_{i}"), F.col(f"_sk_c_{i}")))
    drop = ["_sk_hkey", "_sk_hot", "_sk_salt", "_sk_ckey", "_sk_csalt"]
    drop += [f"_sk_h_{i}" for i in range(len(values))] + [f"_sk_c_{i}" for i in range(len(values))]
    return out.drop(*drop)
