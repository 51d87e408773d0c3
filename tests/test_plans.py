"""Plan checks: no Python UDF on the data path, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from paysift.plans import intake, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.type_fraud_rates, jobs.account_activity, jobs.global_stats,
                                 jobs.star_join, jobs.analytics_base_table, intake.csv_log_ingest,
                                 intake.parse_score_requests, jobs.balance_drain_events])
def test_no_python_on_the_data_path(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(jobs.balance_drain_events(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(amount)" in text or "PushedFilters: [In(type" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "isFlaggedFraud" not in scan and "nameDest" in scan
