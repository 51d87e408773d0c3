"""Scoring of requests against stored sender profiles and a saved model.

A request's sender is looked up in the profiles by exact ID.  A known sender
brings its stored count and mean; a new sender counts as one transaction with
a mean equal to the request's amount.  The request itself is never added to a
profile.  ``amount_vs_avg`` uses the same formula as the feature table.

Rejected requests keep one output row: they are given harmless features for
the model's ``transform`` and their scores are nulled afterwards, so every row takes
the same way and a bad request never fails a batch or a micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import amount_vs_avg
from paysift.ml.model import predict
from paysift.operators.features import NULL_SENDER, sender_figures
from paysift.operators.skew import hot_keys, skew_safe_lookup

# Up to this many distinct senders, a set of requests is sent to the profiles, not the other way round.
FEW_SENDERS = 100_000

SCORE_COLUMNS = ("request_id", "sender_id", "type", "amount", "sender_tx_count",
                 "sender_avg_amount", "amount_vs_avg", "is_fraud", "risk_score", "error")


def profiles_from_log(records: DataFrame) -> DataFrame:
    """Sender profiles straight from records (NaN money as null), as the feature table gives them.

    One row per exact nameOrig with its record count and mean amount (0 when
    it has no amount); null senders give the '0' profile with count 0, mean 0.
    """
    named = F.col("Sender_ID").isNotNull()
    return sender_figures(records.withColumnRenamed("nameOrig", "Sender_ID")).select(
        F.coalesce("Sender_ID", F.lit(NULL_SENDER)).alias("Sender_ID"),
        F.when(named, F.col("sender_tx_count")).otherwise(0).alias("sender_tx_count"),
        F.when(named, F.coalesce("sender_avg_amount", F.lit(0.0))).otherwise(0.0).alias("sender_avg_amount"))


def profiles_of(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profiles of the senders in ``requests``, so that few requests do not move all profiles."""
    senders = requests.where(F.col("sender_id").isNotNull()).select(F.col("sender_id").alias("_s")).distinct()
    if senders.limit(FEW_SENDERS + 1).count() > FEW_SENDERS:
        return profiles
    return profiles.join(F.broadcast(senders), F.col("Sender_ID") == F.col("_s"), "left_semi")


def request_features(valid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Model inputs for parsed requests: profile figures or cold-start defaults.

    The requests are read several times, so they should be a stored table.
    """
    prof = profiles_of(valid, profiles).select(F.col("Sender_ID").alias("sender_id"),
                           F.col("sender_tx_count").alias("_p_count"),
                           F.col("sender_avg_amount").alias("_p_avg"),
                           F.lit(True).alias("_p_known"))
    hot = hot_keys(valid.select("sender_id"), "sender_id")
    joined = skew_safe_lookup(valid, "sender_id", prof, "sender_id",
                              [("_p_count", "_p_count"), ("_p_avg", "_p_avg"), ("_p_known", "_p_known")],
                              hot, salt_source="request_id")
    known = F.coalesce(F.col("_p_known"), F.lit(False))
    count = F.when(known, F.col("_p_count")).otherwise(F.lit(1)).cast("bigint")
    avg = F.when(known, F.col("_p_avg")).otherwise(F.col("amount"))
    return (joined.withColumn("known", known).withColumn("sender_tx_count", count)
            .withColumn("sender_avg_amount", avg)
            .withColumn("amount_vs_avg", amount_vs_avg("amount", "sender_avg_amount"))
            .drop("_p_count", "_p_avg", "_p_known"))


def score_parsed(parsed: DataFrame, profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """One scored or rejected row per parsed request (``error`` null when valid); see ``request_features``."""
    featured = request_features(parsed, profiles)
    harmless = {"type": F.lit(""), "amount": F.lit(0.0), "sender_avg_amount": F.lit(0.0), "amount_vs_avg": F.lit(0.0)}
    rows = featured.select(*[F.coalesce(c, harmless[c]).alias(c) if c in harmless else c for c in featured.columns])
    scored = predict(model, rows)
    return scored.select("request_id", *[F.when(F.col("error").isNull(), F.col(c)).alias(c)
                                         for c in SCORE_COLUMNS if c not in ("request_id", "error")], "error")


def cold_start_share(features: DataFrame) -> DataFrame:
    """Per UTC date of receipt: valid requests, requests from unknown senders, and their share."""
    # The calendar date in UTC, whatever the session's time zone.
    session_zone = features.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_date = F.to_date(F.to_utc_timestamp("received_at", session_zone))
    return (features.groupBy(utc_date.alias("day"))
            .agg(F.count(F.lit(1)).alias("valid_requests"),
                 F.count_if(~F.col("known")).alias("new_sender_requests"))
            .withColumn("new_sender_percent",
                        F.lit(100.0) * F.col("new_sender_requests") / F.col("valid_requests")))
