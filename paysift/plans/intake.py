"""Job entry points for the two intake feeds: CSV export files and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import stats
from paysift.operators.numbering import dense_index
from paysift.plans import warehouse as wh
from paysift.session import new_run_dir
from paysift.sources import csv_export, csv_feed
from paysift.sources.sinks import latest_version, publish, read_latest, write_version
from paysift.sources import requests as rq
from paysift.sources.tables import read_log_lines, read_score_requests


def _classified(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = csv_feed.distinct_lines(read_log_lines(spark, data_dir))
    return lines, csv_feed.classify_lines(lines)


def ingest_feed(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse the feed, write good rows and the quarantine, and report counts per file.

    Returns the written tables: ``rows``, ``quarantine`` and ``summary``.
    """
    spark = lines.sparkSession
    lines = csv_feed.distinct_lines(lines)
    classified = csv_feed.classify_lines(lines).checkpoint(eager=True)
    write_version(csv_feed.good_rows(classified), f"{out_dir}/rows")
    write_version(csv_feed.bad_lines(classified), f"{out_dir}/quarantine")
    write_version(csv_feed.file_summary(lines, classified), f"{out_dir}/summary")
    return {name: read_latest(spark, f"{out_dir}/{name}") for name in ("rows", "quarantine", "summary")}


def csv_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log rows of every good CSV line, bound by header name."""
    return ingest_feed(read_log_lines(spark, data_dir), new_run_dir(spark, "csv_ingest"))["rows"]


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected CSV line with its reason."""
    _, classified = _classified(spark, data_dir)
    return csv_feed.bad_lines(classified)


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: header layout and line counts by kind."""
    lines, classified = _classified(spark, data_dir)
    return csv_feed.file_summary(lines, classified)


def csv_warehouse(lines: DataFrame, out_dir: str) -> wh.Warehouse:
    """Star schema of the feed's good lines in (file_name, line_no) order, written to out_dir.

    Every CSV line is a transaction: there is no deduplication by content, and
    a line's position in that order is its Transaction_ID.
    """
    good = ingest_feed(lines, f"{out_dir}/intake")["rows"]
    log = dense_index(good, ["file_name", "line_no"], "Transaction_ID")
    return wh.write_warehouse(wh.build_warehouse_from_log(log), out_dir)


def csv_export_refresh(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of CSV export files and publish warehouse and statistics together.

    ``out_dir`` receives the three warehouse tables, their row counts, the
    quarantine and the counts per file (under ``intake``), and the statistics document
    (``global_stats``), all of the same lines.  A failed run leaves the outputs of the
    one before in use.  Returns the document; ``open_export`` finds the rest.
    """
    def run(path: str) -> None:
        csv_warehouse(csv_export.read_lines(spark, source_dir), path)
        good = read_latest(spark, f"{path}/intake/rows")
        stats.write_stats_document(stats.global_stats(good), f"{path}/global_stats")

    publish(spark, out_dir, run)
    return open_export(spark, out_dir)["global_stats"]


def open_export(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """What the last finished ``csv_export_refresh`` stored in ``out_dir``, by name."""
    path = latest_version(spark, out_dir)
    return {**wh.open_warehouse(spark, path).tables(),
            "quarantine": read_latest(spark, f"{path}/intake/quarantine"),
            "summary": read_latest(spark, f"{path}/intake/summary"),
            "global_stats": stats.read_stats_document(spark, f"{path}/global_stats")}


def csv_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table built from the CSV export files."""
    built = csv_warehouse(read_log_lines(spark, data_dir), new_run_dir(spark, "csv_warehouse"))
    return built.fact_transaction


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scoring request with typed fields or an error."""
    return rq.parse_score_requests(read_score_requests(spark, data_dir))


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that fail validation, written to a quarantine table and read back."""
    path = new_run_dir(spark, "request_rejections")
    rq.request_rejections(read_score_requests(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies and client retries in the request feed."""
    return rq.request_dedup(read_score_requests(spark, data_dir))
