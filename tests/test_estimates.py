"""Sketch-based estimates against exact counts from DuckDB."""

import os

import pytest

from riskline.plans import reports
from riskline.plans.gold_sql import DAY
from test_gold_oracle import duck

EXACT_DAILY_ACCOUNTS = f"""
SELECT {DAY} AS date, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS fraud_accounts
FROM txn_history WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_account_estimates_within_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _, rows = duck(path, EXACT_DAILY_ACCOUNTS)
    exact = {r[0]: r[1:] for r in rows}
    est = {r["date"]: r for r in reports.approx_distinct_accounts_daily(spark, path).collect()}
    assert set(est) == set(exact)
    for d, (n, accounts, fraud_accounts) in exact.items():
        e = est[d]
        assert e["transactions"] == n
        assert abs(e["est_accounts"] - accounts) <= 0.05 * accounts, d
        assert abs(e["est_fraud_accounts"] - fraud_accounts) <= max(0.05 * fraud_accounts, 2), d
