"""Jobs over archive and topic together, against their reference SQL and
hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskline.operators.behaviour import behaviour_features
from riskline.operators.scoring import SCORING_COLUMNS
from riskline.plans import rebuild, rebuild_sql
from test_arrivals import same_rows
from test_topic_oracle import duck

JOBS = [
    (rebuild.fraud_feature_table, rebuild_sql.FRAUD_FEATURES_SQL),
    (rebuild.full_history_rebuild, rebuild_sql.FULL_HISTORY_KPIS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    cols, want = duck(path, sql)
    assert want
    same_rows(job(spark, path), cols, want)


def test_features_know_only_what_came_before(spark):
    # (id, hours, amount, device, merchant); "b" and "c" share a moment, and "b" lies exactly 24 hours before "d"
    sent = [("a", -30 * 24, 10.0, "D1", "M1"), ("b", 0, 20.0, "D1", "M2"), ("c", 0, 30.0, "D2", "M1"), ("d", 24, 40.0, "D1", "M3")]
    start = dt.datetime(2025, 3, 1)
    rows = [(i, "ACC-1", start + dt.timedelta(hours=h), a, 1.0, 2.0, "City", "CC", d, m) for i, h, a, d, m in sent]
    columns = "transaction_id string, account_id string, event_time timestamp, amount double, latitude double, longitude double, city string, country string, device_id string, merchant_id string"
    tx = spark.createDataFrame(rows, columns).withColumn("is_simulated_fraud", F.lit(None).cast("boolean"))
    got = {r.transaction_id: r for r in behaviour_features(tx).collect()}
    read = lambda i: (got[i].prior_transactions, got[i].count_24h, got[i].amount_24h, got[i].amount_ratio_30d)
    assert read("a") == (0, 0, 0.0, None)
    assert read("b") == (1, 0, 0.0, 2.0)
    assert read("c") == (2, 1, 20.0, 2.0)
    assert read("d") == (3, 2, 50.0, 1.6)
    assert [(got[i].new_device, got[i].new_place, got[i].new_merchant) for i in "abcd"] == [
        (False, False, False), (False, False, True), (True, False, False), (False, False, True)
    ]


def test_rebuilding_again_replaces_both_tables(spark, data_root, tmp_path):
    tables, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = rebuild.full_history_rebuild(spark, tables, out).collect()
    assert rebuild.full_history_rebuild(spark, tables, out).collect() == first
    history, alerts = [spark.read.parquet(f"{out}/{t}") for t in ("history", "alerts")]
    assert history.count() == history.select("transaction_id").distinct().count() == sum(r.total_transactions for r in first)
    assert alerts.count() == history.where("is_fraud = 1").count()
    assert history.where("processed_at IS NULL").count() == alerts.where("created_at IS NULL").count() == 0
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == rejected.where("size(violations) > 0").count() > 0
    assert spark.table("kpi_daily").count() == len(first)


def test_only_needed_columns_are_merged_and_only_flagged_rows_sorted(spark, data_root, tmp_path, monkeypatch):
    merged, sorted_files = [], []
    score, write = rebuild.score_transactions, rebuild.write_alerts
    monkeypatch.setattr(rebuild, "score_transactions", lambda tx: merged.append(tx) or score(tx))
    monkeypatch.setattr(rebuild, "write_alerts", lambda df, *a, **b: sorted_files.extend(df.inputFiles()) or write(df, *a, **b))
    rebuild.full_history_rebuild(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    assert set(merged[0].columns) == set(SCORING_COLUMNS)
    assert sorted_files and all("/flagged/" in f for f in sorted_files)
