"""Job entry points: each reads the tables of one data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``txn_log``, ``log_lines``, ``score_requests`` and
``known_accounts``.  Jobs that write tables, models or checkpoints put them in
a fresh folder under the session's shared workspace (see ``paysift.session``)
and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import quality, records, reports, stats, trails
from paysift.sources.sinks import read_latest, write_json_records
from paysift.sources.tables import read_txn_log


def _records(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Records of the log, optionally only those meeting ``where``.

    Copies of a record are identical, so a condition on its columns can be
    applied before the dedup shuffle: it is pushed into the Parquet scan and
    only matching rows are shuffled.
    """
    log = read_txn_log(spark, data_dir)
    return records.distinct_records(log if where is None else log.where(where))


def _not_null(*cols: str):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- reports over the records of the log -----------------------------------

def type_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, volume and mean amount per stored type spelling."""
    return reports.type_fraud_rates(_records(spark, data_dir, _not_null("type")))


def top_senders_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 senders who sent the most money."""
    return reports.top_senders_by_volume(_records(spark, data_dir, _not_null("nameOrig")))


def top_receivers_by_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 receivers that received the most money."""
    return reports.top_receivers_by_inflow(_records(spark, data_dir, _not_null("nameDest")))


def merchant_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: payments, distinct payers, money and step range."""
    return reports.merchant_inflows(_records(spark, data_dir, F.col("nameDest").startswith("M")))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: counts and sums as sender and as receiver."""
    return reports.account_activity(_records(spark, data_dir))


def fraud_account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts involved in fraud, with fraud counts and amounts by role."""
    return reports.fraud_account_exposure(_records(spark, data_dir))


def sender_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: records of each transaction type."""
    return reports.sender_type_mix(_records(spark, data_dir, _not_null("nameOrig")))


def sender_hourly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest sender-hours."""
    return reports.sender_hourly_bursts(_records(spark, data_dir, _not_null("nameOrig", "step")))


def amount_band_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by order of magnitude of the amount."""
    return reports.amount_band_fraud(_records(spark, data_dir, _not_null("amount") & ~F.isnan("amount")))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, volume and frauds per hourly step."""
    return reports.hourly_volume(_records(spark, data_dir, _not_null("step")))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per hour of day across all days."""
    return reports.hour_of_day_profile(_records(spark, data_dir, _not_null("step")))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per simulated day: records, volume, frauds and distinct senders."""
    return reports.daily_totals(_records(spark, data_dir, _not_null("step")))


# --- money trails and behaviour -------------------------------------------------

def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that fraud money can have reached through later transfers, and when it first could."""
    return trails.fraud_money_trail(_records(spark, data_dir, _not_null("step", "nameDest")))


def transfer_cash_out_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose receiver cashes out within a day."""
    return trails.transfer_cash_out_chains(_records(spark, data_dir, _not_null("step") & F.col("type").isin("TRANSFER", "CASH_OUT")))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and step: transactions and amount of the last 24 steps."""
    return trails.sender_velocity(_records(spark, data_dir, _not_null("nameOrig", "step")))


def receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and day: distinct senders and money received."""
    return trails.receiver_fan_in(_records(spark, data_dir, _not_null("nameDest", "step")))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The switch's legacy fraud flag against the label, per type."""
    return trails.fraud_rule_backtest(_records(spark, data_dir, _not_null("isFraud")))


# --- dashboard statistics ----------------------------------------------------

def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats document, written as JSON and served by reading it back."""
    from paysift.session import new_run_dir
    path = new_run_dir(spark, "global_stats")
    stats.write_stats_document(stats.global_stats(_records(spark, data_dir)), path)
    return stats.read_stats_document(spark, path)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per type spelling, most frequent first."""
    return stats.type_distribution(_records(spark, data_dir, _not_null("type")))


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe versus fraud record counts, always two rows."""
    return stats.fraud_distribution(_records(spark, data_dir))


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs as the dashboard displays them."""
    return stats.kpi_report(stats.global_stats(_records(spark, data_dir)))


# --- data quality ------------------------------------------------------------

def dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with redelivered copies removed, written as a table and read back."""
    from paysift.session import new_run_dir
    path = new_run_dir(spark, "dedup_log")
    _records(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return records.duplicate_deliveries(read_txn_log(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrive after a record with a later step."""
    return records.late_records(_records(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data-quality problem in the log."""
    return quality.log_quality_report(read_txn_log(spark, data_dir))


def raw_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored type spelling with its canonical form and count."""
    return quality.raw_type_spellings(_records(spark, data_dir, _not_null("type")))


def balance_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose balances do not reconcile with the amount."""
    return quality.balance_mismatch_audit(_records(spark, data_dir, quality.audit_condition()))


def balance_drain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and cash-outs that empty the sender's balance."""
    return quality.balance_drain_events(_records(spark, data_dir, quality.drain_condition()))


# --- warehouse ---------------------------------------------------------------

def _built_warehouse(spark: SparkSession, data_dir: str, limit: int | None = None,
                     label: str = "warehouse"):
    """Build the star schema of the log and write it to a fresh warehouse folder."""
    from paysift.plans import warehouse as wh
    from paysift.session import new_run_dir
    built = wh.build_warehouse(read_txn_log(spark, data_dir), limit=limit)
    return wh.write_warehouse(built, new_run_dir(spark, label))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema of the whole log; returns the written fact table."""
    return _built_warehouse(spark, data_dir).fact_transaction


def sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development star schema of the first 100,000 records by arrival."""
    return _built_warehouse(spark, data_dir, limit=100_000, label="sample_warehouse").fact_transaction


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surrogate key per account seen on either side (the stored warehouse's dimension)."""
    return _stored_warehouse(spark, data_dir).dim_account


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key per observed step, by first appearance (the stored warehouse's dimension)."""
    return _stored_warehouse(spark, data_dir).dim_time


def _stored_warehouse(spark: SparkSession, data_dir: str):
    from paysift.plans.model_jobs import stored_warehouse
    return stored_warehouse(spark, data_dir)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the stored warehouse with account keys resolved back to IDs."""
    from paysift.plans import warehouse as wh
    return wh.star_join(_stored_warehouse(spark, data_dir))


def warehouse_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, volume and frauds by hour, type and kind of receiver, with all subtotals."""
    from paysift.plans import warehouse as wh
    return wh.query_warehouse(_stored_warehouse(spark, data_dir), wh.CUBE_QUERY)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.plans.model_jobs import feature_table
    return feature_table(spark, data_dir)


def analytics_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, exported as headered CSV and read back."""
    from paysift.sources.sinks import read_features_csv, write_features_csv
    from paysift.session import new_run_dir
    path = new_run_dir(spark, "analytics_base_table")
    write_features_csv(_features(spark, data_dir), path)
    return read_features_csv(spark, path)


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sender profiles (count and mean amount), read back from their table."""
    from paysift.operators import features
    from paysift.session import new_run_dir, target_partitions
    path = new_run_dir(spark, "sender_profiles")
    features.write_profiles(features.sender_profiles(_features(spark, data_dir)), path,
                            target_partitions(spark))
    return read_latest(spark, path)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 transactions most unusual for their sender."""
    from paysift.operators import features
    return features.unusual_transactions(_features(spark, data_dir))


def first_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 distinct senders by first appearance."""
    from paysift.operators import features
    return features.first_senders(_features(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 latest transactions, also emitted as JSON records."""
    from paysift.operators import dashboard
    from paysift.session import new_run_dir
    wh_tables = _stored_warehouse(spark, data_dir)
    recent = dashboard.recent_transactions(wh_tables.fact_transaction, wh_tables.dim_account)
    path = new_run_dir(spark, "recent_transactions")
    write_json_records(recent, path)
    return read_latest(spark, path, "json", schema=recent.schema)


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest transactions as the dashboard prints them."""
    from paysift.operators import dashboard
    wh_tables = _stored_warehouse(spark, data_dir)
    return dashboard.transaction_report(
        dashboard.recent_transactions(wh_tables.fact_transaction, wh_tables.dim_account))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the warehouse tables and of the feature table."""
    from paysift.plans import warehouse as wh
    built = _stored_warehouse(spark, data_dir)
    tables = built.tables()
    tables["analytics_base_table"] = _features(spark, data_dir)
    return wh.row_counts(tables)


# --- approximate figures and incremental loads ---------------------------------

def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders, receivers and accounts."""
    from paysift.operators import approx
    return approx.approx_distinct_accounts(read_txn_log(spark, data_dir))


def approx_daily_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per simulated day."""
    from paysift.operators import approx
    return approx.approx_daily_senders(read_txn_log(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per standard type."""
    from paysift.operators import approx
    return approx.approx_amount_quantiles(_records(spark, data_dir))


def approx_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers that hold at least 1% of all records."""
    from paysift.operators import approx
    return approx.top_receivers_share(_records(spark, data_dir))


def account_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier account dimension extended in place with the log's new accounts."""
    from paysift.plans import incremental
    from paysift.session import new_run_dir
    from paysift.sources.tables import read_known_accounts
    return incremental.account_key_upsert(read_known_accounts(spark, data_dir),
                                          read_txn_log(spark, data_dir),
                                          new_run_dir(spark, "account_key_upsert"))
