import math
import os

import duckdb
import pytest

from riskline.plans import audits, gold, insights, reports
from riskline.plans.gold_sql import ORACLES

JOBS = {
    "kpi_summary": gold.kpi_summary,
    "kpi_daily": gold.kpi_daily,
    "geo_risk": gold.geo_risk,
    "merchant_category_risk": gold.merchant_category_risk,
    "timeseries_minute": gold.timeseries_minute,
    "fraud_by_reason": gold.fraud_by_reason,
    "alert_detail_view": gold.alert_detail_view,
    "load_reconciliation": gold.load_reconciliation,
    "kpi_by_currency": reports.kpi_by_currency,
    "score_distribution": reports.score_distribution,
    "triage_cards": insights.triage_cards,
    "account_risk_summary": reports.account_risk_summary,
    "exposure_by_rule_family": insights.exposure_by_rule_family,
    "repeat_offender_accounts": reports.repeat_offender_accounts,
    "rolling_7day_fraud_rate": reports.rolling_7day_fraud_rate,
    "first_alert_per_account": reports.first_alert_per_account,
    "alerts_by_rule": insights.alerts_by_rule,
    "city_ranking": insights.city_ranking,
    "duplicate_history_audit": audits.duplicate_history_audit,
    "dim_calendar": insights.dim_calendar,
    "incident_queue": insights.incident_queue,
    "heavy_hitter_accounts": insights.heavy_hitter_accounts,
    "merchant_risk_ranking": insights.merchant_risk_ranking,
    "rule_cooccurrence": insights.rule_cooccurrence,
    "seasonality_profile": insights.seasonality_profile,
    "star_slice": insights.star_slice,
    "risk_by_dimension": insights.risk_by_dimension,
    "alert_latency_daily": reports.alert_latency_daily,
    "category_contract_drift": audits.category_contract_drift,
    "kpi_period_change": insights.kpi_period_change,
    "history_alert_reconciliation": audits.history_alert_reconciliation,
    "rule_vs_stored_score_drift": audits.rule_vs_stored_score_drift,
}
LOOSE = {"latitude", "longitude"}


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("txn_history", "fraud_alerts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def same(a, b, col):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        tol = 1e-4 + 1e-9 if col in LOOSE else 1e-9 * max(1.0, abs(float(b)))
        return math.isclose(float(a), float(b), abs_tol=tol)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    df = JOBS[name](spark, path)
    cols, want = duck(path, ORACLES[name])
    assert cols == df.columns
    have = [tuple(r) for r in df.collect()]
    assert len(have) == len(want)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    for h, w in zip(sorted(have, key=key), sorted(want, key=key)):
        for c, x, y in zip(cols, h, w):
            assert same(x, y, c), (name, c, h, w)
