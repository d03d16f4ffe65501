"""Locks, repairs, reported figures, topic order and rule sets: against their
reference SQL, and on hand-worked rows."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from riskline.plans import audits, backtest, case_sql, gold_sql, locks, ordering, rebuild_sql, repair, reported, topic_sql
from test_arrivals import same_rows

JOBS = [
    (locks.account_lock_impact, case_sql.ACCOUNT_LOCKS_SQL),
    (repair.history_alert_repair, gold_sql.HISTORY_ALERT_REPAIR_SQL),
    (reported.kpi_as_reported, gold_sql.KPI_AS_REPORTED_SQL),
    (ordering.account_order_audit, topic_sql.ACCOUNT_ORDER_AUDIT_SQL),
    (backtest.rule_set_backtest, rebuild_sql.RULE_SET_BACKTEST_SQL),
]
TABLES = ("txn_history", "fraud_alerts", "txn_messages", "archive_lines")
START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    cur = con.execute(sql)
    cols, want = [d[0] for d in cur.description], cur.fetchall()
    assert want
    same_rows(job(spark, path), cols, want)


def plain_locks(alerts):
    """Locks as (account, start hour), looking at one alert after the other."""
    first = {}
    for tx, account, paid, created, alert in alerts:
        first[tx] = min(first.get(tx, (created, alert, account, paid)), (created, alert, account, paid))
    found = {}
    for created, _, account, paid in sorted(first.values()):
        starts = found.setdefault(account, [])
        if not any(s <= t < s + 24 for s in starts for t in (created, paid)):
            starts.append(created)
    return {(a, s) for a, starts in found.items() for s in starts}


@pytest.mark.parametrize("seed", range(3))
def test_locks_equal_a_walk_through_all_alerts(spark, seed):
    rng = random.Random(seed)
    alerts = []
    for i in range(600):
        created = rng.randrange(900)
        late = rng.choice([0, 0, 0, 1, 5, 23, 24, 25, 60, 300])
        alerts.append((f"t{rng.randrange(500)}", f"ACC-{rng.choice('1112')}", created - late, created, f"{i:04d}"))
    hours = lambda n: START + dt.timedelta(hours=n)
    rows = [(t, a, hours(p), hours(c), i) for t, a, p, c, i in alerts]
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, timestamp timestamp, created_at timestamp, alert_id string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, 7)  # an account's alerts span many batches
    try:
        got = locks.account_locks(df).collect()
    finally:
        spark.conf.unset(size)
    assert {(r.account_id, (r.lock_start - START) // dt.timedelta(hours=1)) for r in got} == plain_locks(alerts)
    assert all(r.lock_end - r.lock_start == dt.timedelta(hours=24) for r in got)


def test_repaired_tables_agree_and_stay_as_they_are(spark, data_root, tmp_path):
    tables, out = os.path.join(data_root, "odd"), str(tmp_path)
    rows = repair.history_alert_repair(spark, tables, out)
    stored_h, stored_a = [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("txn_history", "fraud_alerts")]
    h = spark.read.parquet(f"{out}/history").select(*stored_h.columns)
    a = spark.read.parquet(f"{out}/alerts").select(*stored_a.columns)
    assert audits.history_alert_issues(h, a).count() == 0
    again = repair.repaired_rows(h, a)
    assert again.select(*h.columns).exceptAll(h).count() == again.where("copies > 1 OR alert_action <> 'kept'").count() == 0
    assert again.where("alert_id IS NOT NULL").select(*a.columns).exceptAll(a).count() == 0
    # Every stored row is still there, either in place or set aside.
    removed_h, removed_a = [spark.read.parquet(f"{out}/removed_{t}") for t in ("history", "alerts")]
    assert removed_h.count() == stored_h.count() - rows.count() > 0
    assert stored_h.exceptAll(h.unionAll(removed_h)).count() == stored_a.exceptAll(a.unionAll(removed_a)).count() == 0


def history(spark, rows):
    """History from (account, day paid, day stored, amount, is_fraud)."""
    day = lambda n: START + dt.timedelta(days=n, hours=12)
    columns = "account_id string, timestamp timestamp, processed_at timestamp, amount double, is_fraud int"
    return spark.createDataFrame([(a, day(p), day(s), x, f) for a, p, s, x, f in rows], columns).withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def test_reported_figures_outlive_later_loads_and_repairs(spark, tmp_path):
    table = str(tmp_path / "versions")
    first = [("A", 0, 0, 1.0, 0), ("B", 0, 0, 2.0, 1), ("B", 0, 1, 4.0, 1)]
    read = lambda df: {((r.date - START.date()).days, (r.report_date - START.date()).days): (r.total_transactions, r.total_fraud_amount, r.total_compromised_accounts, r.new_transactions, r.is_current) for r in df.collect()}
    got = read(reported.extend_versions(reported.kpi_versions(history(spark, first)), table))
    assert got == {(0, 0): (2, 2.0, 1, 2, False), (0, 1): (3, 6.0, 1, 1, True)}
    # Day 1 goes on after the first load, day 3 follows, and a row of day 0 is gone.
    later = first[1:] + [("C", 0, 1, 8.0, 1), ("A", 3, 3, 1.0, 0)]
    got = read(reported.extend_versions(reported.kpi_versions(history(spark, later)), table))
    assert got == {(0, 0): (2, 2.0, 1, 2, False), (0, 1): (3, 14.0, 2, 2, True), (3, 3): (1, 0.0, 0, 1, True)}


@pytest.mark.parametrize("slice_offsets", [1, 2, 1000])
def test_overtaken_messages(spark, slice_offsets):
    # (offset, partition, second of the event, key)
    sent = [(0, 0, 10, b"A"), (1, 0, 10, b"A"), (2, 0, 4, b"B"), (3, 1, 12, None), (4, 0, 11, b"A"), (5, 1, 20, b"A")]
    rows = [(f"t{o}", "A", START + dt.timedelta(seconds=s), o, k, p) for o, p, s, k in sent]
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, event_time timestamp, msg_offset bigint, msg_key binary, topic_partition int")
    assert [tuple(r) for r in ordering.order_faults(df, slice_offsets).collect()] == [("A", 6, 2, 2, 1, 1, 6.0)]


def test_accounts_are_disturbed_once_a_month(spark):
    rows = [("A", 5.0, False, True, True), ("A", 5.0, None, True, True), ("B", 7.0, True, True, False), ("B", 9.0, True, True, True), ("C", 1.0, True, False, True)]
    df = spark.createDataFrame(rows, "account_id string, amount double, is_simulated_fraud boolean, has_labels boolean, flagged boolean")
    flags = F.array(F.struct(F.lit("x").alias("rule_set"), "flagged"))
    got = backtest.monthly_comparison(df.withColumn("event_time", F.lit(START)).withColumn("flags", flags)).collect()
    assert [tuple(r) for r in got] == [("x", START.date(), 4, 1, 2, 1, 0.3333, 0.5, 9.0, 7.0, 1)]
