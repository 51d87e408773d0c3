"""Storing intermediate tables and joining on keys that a large share of the rows may hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import new_run_dir, target_partitions

# A key is spread over all tasks when it holds more than this share of an even task's rows.
HOT_SHARE = 0.25
# Up to this many keys (some tens of MB) are sent to wide rows; beyond, both sides are shuffled.
FEW_KEYS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, keys: DataFrame, on: Sequence[str], count: str,
                 spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per key and its number of rows.

    Keys with very many rows are salted: their rows are dealt by ``spread_by``
    over all tasks, and the one matching row is copied to each of them.  There
    are at most ``tasks / HOT_SHARE`` such keys, so the table that marks them is
    small enough to broadcast.  ``keys`` should be a stored table, since it is
    read several times.
    """
    tasks = target_partitions(rows.sparkSession)
    total = keys.agg(F.sum(count)).first()[0] or 0
    limit = max(1000, int(HOT_SHARE * total / tasks))
    hot = keys.where(F.col(count) > limit).select(*on, F.lit(True).alias("_hot"))
    marked = rows.join(F.broadcast(hot), list(on), "left")
    salted = marked.withColumn("_salt", F.when(
        F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(tasks))).otherwise(F.lit(0)).cast("int"))
    salts = F.when(F.col(count) > limit, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(
        F.array(F.lit(0)))
    copies = keys.withColumn("_salt", F.explode(salts))
    return salted.join(copies, [*on, "_salt"]).drop("_hot", "_salt")


def with_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The ``rows`` whose ``on`` is among the stored ``keys``; wide rows stay in place if the keys are few."""
    few = keys.count() <= FEW_KEYS
    return rows.join(F.broadcast(keys) if few else keys, on, "left_semi")
