"""Where live requests differ from the rows a model was trained on, feature by feature.

Numeric features are compared over bins that each hold about a tenth of the
training rows, the type over its values.  A feature's drift is the population
stability index: 0 for equal shares, above about 0.2 when retraining is due.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC = ("amount", "sender_tx_count", "sender_avg_amount", "amount_vs_avg")
BINS = 10
# Parts in which rows are counted to find the bins' limits.
PARTS = 1000
# Empty bins count as this share, which keeps their logarithm finite.
LEAST_SHARE = 0.0001


def bin_limits(trained: DataFrame) -> dict[str, list[float]]:
    """Ascending distinct upper limits of each numeric feature's bins, exact at any size; the last bin has none.

    Rows are counted in narrow parts between approximate quantiles.  The counts show in which
    part each limit lies, and only the values of those parts are ranked.
    """
    n = trained.count()
    if not n:
        return {f: [] for f in NUMERIC}
    found = trained.approxQuantile(list(NUMERIC), [i / PARTS for i in range(1, PARTS)], 0.5 / PARTS)
    cuts = [[-math.inf, *sorted({c for c in of_one if math.isfinite(c)} or {0.0}), math.inf] for of_one in found]
    parts = Bucketizer(splitsArray=cuts, inputCols=list(NUMERIC), outputCols=[f"{f}_part" for f in NUMERIC], handleInvalid="keep")
    values = (parts.transform(trained).select(F.explode(F.array(*(
        F.struct(F.lit(i).alias("feature"), F.col(f"{f}_part").alias("part"), F.col(f).cast("double").alias("value"))
        for i, f in enumerate(NUMERIC)))).alias("x")).select("x.*"))
    counts = values.groupBy("feature", "part").agg(F.count(F.lit(1)).alias("rows")).orderBy("feature", "part").collect()
    places, wanted = [-(-k * n // BINS) - 1 for k in range(1, BINS)], []
    for i in range(len(NUMERIC)):
        start = 0
        for r in (r for r in counts if r.feature == i):
            wanted += [(i, r.part, p - start) for p in places if start <= p < start + r.rows]
            start += r.rows
    targets = F.broadcast(trained.sparkSession.createDataFrame(wanted, "feature int, part double, place bigint"))
    near = (values.join(targets.select("feature", "part").distinct(), ["feature", "part"], "left_semi")
            .groupBy("feature", "part", "value").agg(F.count(F.lit(1)).alias("rows")))
    end = F.sum("rows").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = near.withColumn("end", end).join(targets, ["feature", "part"])
    # At most one row per bin reaches the driver.
    limits = ranked.where("place < end and place >= end - rows").select("feature", "value").distinct().collect()
    return {f: sorted(r.value for r in limits if r.feature == i) for i, f in enumerate(NUMERIC)}


def _counts(rows: DataFrame, limits: dict[str, list[float]], name: str) -> DataFrame:
    """Rows per feature and bin, or type, as column ``name``."""
    def place(feature: str):
        below = sum(((F.col(feature) > limit).cast("int") for limit in limits[feature]), F.lit(1))
        return F.struct(F.lit(feature).alias("feature"), below.alias("bin"), F.lit(None).cast("string").alias("type"))

    kind = F.struct(F.lit("type").alias("feature"), F.lit(None).cast("int").alias("bin"), F.col("type"))
    return (rows.select(F.explode(F.array(*map(place, NUMERIC), kind)).alias("x"))
            .groupBy("x.feature", "x.bin", "x.type").agg(F.count(F.lit(1)).alias(name)))


def feature_drift(trained: DataFrame, live: DataFrame) -> DataFrame:
    """Shares of both tables' rows and the drift per feature and bin, empty bins included."""
    limits = bin_limits(trained)
    bins = [(f, i + 1, x) for f in NUMERIC for i, x in enumerate([*limits[f], None])]
    empty = trained.sparkSession.createDataFrame(bins, "feature string, bin int, upper_limit double")
    both = (empty.unionByName(_counts(trained, limits, "trained"), allowMissingColumns=True)
            .unionByName(_counts(live, limits, "live"), allowMissingColumns=True)
            .groupBy("feature", "bin", "type").agg(
                F.max("upper_limit").alias("upper_limit"), F.coalesce(F.sum("trained"), F.lit(0)).alias("trained"),
                F.coalesce(F.sum("live"), F.lit(0)).alias("live")))
    # From here on there is one row per bin.
    feature = Window.partitionBy("feature")

    def share(name: str):
        return F.coalesce(F.col(name) / F.nullif(F.sum(name).over(feature), F.lit(0)), F.lit(0.0))

    number = F.row_number().over(feature.orderBy("bin", "type"))
    shares = both.select("feature", number.alias("bin"), "upper_limit", "type",
                         share("trained").alias("log_share"), share("live").alias("request_share"))
    old, new = (F.greatest(F.col(c), F.lit(LEAST_SHARE)) for c in ("log_share", "request_share"))
    return (shares.withColumn("drift", (new - old) * F.log(new / old))
            .withColumn("feature_drift", F.sum("drift").over(feature)))
