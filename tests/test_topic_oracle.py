"""Topic jobs against their DuckDB reference SQL on the stored topic and on
the odd copy of it (nulls, repeated rows, repeated keys)."""

import os

import duckdb
import pytest

from riskline.plans import audits, transactions
from riskline.plans.topic_sql import ORACLES
from test_gold_oracle import same

JOBS = {
    "validate_contract": transactions.validate_contract,
    "dedup_transactions": transactions.dedup_transactions,
    "previous_location": transactions.previous_location,
    "velocity_trailing": transactions.velocity_trailing,
    "leg_distance": transactions.leg_distance,
    "impossible_travel": transactions.impossible_travel,
    "burst_membership": transactions.burst_membership,
    "unknown_device": transactions.unknown_device,
    "batch_scoring": transactions.batch_scoring,
    "to_alerts": transactions.to_alerts,
    "daily_kpi_from_stream": transactions.daily_kpi_from_stream,
    "label_evaluation": transactions.label_evaluation,
    "velocity_tumbling": transactions.velocity_tumbling,
    "midnight_cashout": transactions.midnight_cashout,
    "threshold_sweep": transactions.threshold_sweep,
    "travel_legs_report": transactions.travel_legs_report,
    "travel_route_hotspots": transactions.travel_route_hotspots,
    "amount_outliers": transactions.amount_outliers,
    "burst_episodes": transactions.burst_episodes,
    "pattern_score": transactions.pattern_score,
    "account_profiles": transactions.account_profiles,
    "with_event_time": transactions.with_event_time,
    "ingest_lag_by_hour": transactions.ingest_lag_by_hour,
    "velocity_per_batch": transactions.velocity_per_batch,
    "archive_topic_reconciliation": audits.archive_topic_reconciliation,
}


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("txn_messages", "archive_lines"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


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


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_report_bounds(spark, data_root, folder):
    """Per arrival day, each rule counts at most the rejected messages (all
    minus valid, from the reference SQL), the rules together count at least
    them, and the share is messages over all messages of the day."""
    from riskline.plans.topic_sql import _VALID_ROWS

    path = os.path.join(data_root, folder)
    _, all_rows = duck(path, "SELECT CAST(timezone('UTC', broker_ts) AS DATE), count(*) FROM txn_messages GROUP BY 1")
    _, valid_rows = duck(path, f"SELECT CAST(timezone('UTC', broker_ts) AS DATE), count(*) FROM ({_VALID_ROWS}) GROUP BY 1")
    totals = dict(all_rows)
    rejected = {d: n - dict(valid_rows).get(d, 0) for d, n in totals.items()}
    report = transactions.quarantine_report(spark, path).collect()
    by_day = {}
    for r in report:
        assert r["messages"] > 0
        assert r["share_pct"] == round(100 * r["messages"] / totals[r["arrival_date"]], 2)
        by_day.setdefault(r["arrival_date"], []).append(r["messages"])
    assert {d for d, n in rejected.items() if n > 0} == set(by_day)
    for d, counts in by_day.items():
        assert max(counts) <= rejected[d] <= sum(counts), d
