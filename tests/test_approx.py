"""Approximate figures against exact counts computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from paysift.plans import jobs

from compare import duck_rows

RECORDS = "(SELECT DISTINCT ON (seq_no) * FROM txn_log)"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_estimates_within_two_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = jobs.approx_distinct_accounts(spark, d).first()
    _, rows = duck_rows("""
        SELECT count(DISTINCT nameOrig), count(DISTINCT nameDest),
               (SELECT count(DISTINCT a) FROM (SELECT nameOrig a FROM txn_log UNION ALL
                                               SELECT nameDest FROM txn_log))
        FROM txn_log""", d)
    for got, want in zip((est.senders_est, est.receivers_est, est.accounts_est), rows[0]):
        assert abs(got - want) <= 0.02 * want
    daily = {r.day: r.senders_est for r in jobs.approx_daily_senders(spark, d).collect()}
    _, exact = duck_rows("""SELECT CAST(floor((step - 1) / 24) + 1 AS BIGINT), count(DISTINCT nameOrig)
                            FROM txn_log WHERE step IS NOT NULL AND nameOrig IS NOT NULL GROUP BY 1""", d)
    assert set(daily) == {day for day, _ in exact}
    for day, want in exact:
        assert abs(daily[day] - want) <= 0.02 * want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantile_ranks_within_one_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.type: r for r in jobs.approx_amount_quantiles(spark, d).collect()}
    _, amounts = duck_rows(f"""SELECT type, list(amount ORDER BY amount) FROM {RECORDS}
        WHERE type IN ('CASH_OUT','TRANSFER','PAYMENT','CASH_IN','DEBIT')
          AND amount IS NOT NULL AND NOT isnan(amount) GROUP BY type""", d)
    assert set(got) == {t for t, _ in amounts}
    for t, values in amounts:
        n = len(values)
        assert got[t].n == n
        for q, value in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_receivers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.Receiver_ID: r.count_est for r in jobs.approx_top_receivers(spark, d).collect()}
    _, rows = duck_rows(f"SELECT nameDest, count(*) FROM {RECORDS} GROUP BY nameDest", d)
    total = sum(c for _, c in rows)
    exact = {k: c for k, c in rows if k is not None}
    for k, c in exact.items():
        if c >= 0.01 * total:
            assert k in got
    for k, c in got.items():
        assert exact[k] >= 0.005 * total and abs(c - exact[k]) <= 0.001 * total
