"""How the fraud model would have done in use: trained on earlier records, tried on later ones.

The held-out rows of ``train_fraud_model`` are drawn from the whole period, and the
sender figures of its training rows include later payments.  Here nothing that
arrived later reaches the model or the profiles, and each later record is
scored as a new request would have been.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.columns import nan_to_null
from paysift.ml import metrics, model, scoring, split
from paysift.operators import features
from paysift.plans import warehouse as wh
from paysift.plans.model_jobs import train_and_evaluate
from paysift.session import new_run_dir
from paysift.sources.sinks import read_latest, write_version
from paysift.sources.tables import read_txn_log

LATER_SHARE = 0.2


def backtest(txns: DataFrame, out_dir: str, later_share: float = LATER_SHARE, **model_params) -> DataFrame:
    """Scores of the ``later_share`` of the records that arrived last, one row each.

    Writes the model and its evaluation on held-out earlier rows (``training``), the
    stored profiles, the scores, and their ``classification_report`` and
    ``confusion_matrix`` under ``out_dir``.
    """
    spark = txns.sparkSession
    log = wh.number_records(txns).select("Transaction_ID", F.col("nameOrig").alias("Sender_ID"), "type", "amount", "isFraud")
    n = log.count()
    first_later = n - split.split_sizes(n, 0, later_share)[0]
    write_version(features.analytics_base_table(log.where(F.col("Transaction_ID") < first_later)), f"{out_dir}/features")
    earlier = read_latest(spark, f"{out_dir}/features")
    write_version(split.stratified_split(earlier), f"{out_dir}/split")
    trained = train_and_evaluate(read_latest(spark, f"{out_dir}/split"), f"{out_dir}/training", **model_params)
    write_version(features.sender_profiles(earlier), f"{out_dir}/profiles")

    later = log.where(F.col("Transaction_ID") >= first_later).select(
        F.col("Transaction_ID").alias("request_id"), F.coalesce("Sender_ID", F.lit(features.NULL_SENDER)).alias("sender_id"),
        F.upper(F.coalesce("type", F.lit("0"))).alias("type"), F.coalesce(nan_to_null("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce("isFraud", F.lit(0)).alias("isFraud"))
    scored = model.predict(model.load(trained.model_path),
                           scoring.request_features(later, read_latest(spark, f"{out_dir}/profiles")))
    write_version(scored.select(F.col("request_id").alias("Transaction_ID"), "isFraud", "known", "sender_tx_count",
                                "sender_avg_amount", "amount_vs_avg", "risk_score", "is_fraud"), f"{out_dir}/scores")
    scores = read_latest(spark, f"{out_dir}/scores")
    for name, report in (("classification_report", metrics.classification_report), ("confusion_matrix", metrics.confusion_matrix)):
        write_version(report(scores, "isFraud", "is_fraud"), f"{out_dir}/{name}")
    return scores


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the log, scored by a model and profiles of the rest."""
    return backtest(read_txn_log(spark, data_dir), new_run_dir(spark, "backtest"))
