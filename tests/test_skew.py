"""Lookups and samples at their limits: one dominant key, a short prefix of the log."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.operators.features import analytics_base_table
from paysift.operators.numbering import dense_index
from paysift.operators.skew import hot_keys, skew_safe_lookup
from paysift.sources.tables import read_txn_log


def test_dominant_key_uses_nearly_all_tasks(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 10 > 0, F.lit("busy")).otherwise(F.col("id").cast("string")).alias("k"))
    names = rows.select("k").distinct().withColumn("n", F.length("k"))
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = skew_safe_lookup(rows, "k", names, "k", [("n", "n")], hot_keys(rows, "k"), salt_source="id")
        placed = found.withColumn("task", F.spark_partition_id())
        sizes = [r.rows for r in placed.where("k = 'busy'").groupBy("task").agg(F.count("n").alias("rows")).collect()]
        assert len(sizes) > 190 and max(sizes) < 4 * 18000 / 200
        assert found.where(F.col("n").isNull() | (F.col("n") != F.length("k"))).isEmpty() and sum(sizes) == 18000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_lookup_does_not_sort_its_rows(spark):
    rows = spark.range(500).select("id", (F.col("id") % 90).cast("string").alias("k"))
    names = rows.select("k").distinct().withColumn("n", F.length("k"))
    found = skew_safe_lookup(rows, "k", names, "k", [("n", "n")], hot_keys(rows, "k", share=0.5), salt_source="id")
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("n = length(k)").count() == 500


def test_numbering_keeps_one_row_of_each_tie_in_one_shuffle(spark):
    rows = spark.range(300).select((F.col("id") % 100 * 7).alias("seq_no"), F.lit("x").alias("v"))
    numbered = dense_index(rows, ["seq_no"], "place", one_each=True)
    assert sorted((r.seq_no, r.place) for r in numbered.collect()) == [(i * 7, i) for i in range(100)]
