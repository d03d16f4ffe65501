"""Jobs over a tables folder whose rows are few enough to work out by hand.

All transactions, accounts and broken messages here are made up for the test.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import TOPIC_SCHEMA, event
from riskline.plans import audits, gold, loads, model, streams, transactions
from riskline.sources import archive

DAY = "2025-09-15"
NEW_YORK = {"latitude": 40.7128, "longitude": -74.006, "city": "New York", "country": "US"}
LONDON = {"latitude": 51.5074, "longitude": -0.1278, "city": "London", "country": "GB"}
ARCHIVE_SCHEMA = "archive_file string, line_no int, line string, year int, month int, day int, hour int"


def tx_id(n):
    return f"5d781ac8-f90d-4a03-88b1-{n:012d}"


def payment(n, account, time, amount, category="GROCERY", place=NEW_YORK, **over):
    merchant = {"merchant_id": "MER-1", "name": "Test Shop", "category": category}
    return json.dumps(event(
        transaction_id=tx_id(n), account_id=account, timestamp=f"{DAY}T{time}+00:00", amount=amount,
        merchant=merchant, location=place, **over,
    ))


FIRST = payment(1, "ACC-0001", "10:00:00", 100.0)
ABROAD = payment(2, "ACC-0001", "10:10:00", 900.0, "TRAVEL", LONDON)
EARLY = payment(3, "ACC-0002", "09:00:00", 50.0)
BROKEN = "not a message"
WRONG = payment(4, "ACC-0002", "10:21:00", 0, place=NEW_YORK | {"country": "USA"})

#: Message text and arrival time; offsets count from 0.
TOPIC = [
    (FIRST, "10:00:10"),
    (FIRST, "10:00:20"),
    (ABROAD, "10:10:05"),
    (EARLY, "10:20:00"),
    (BROKEN, "10:21:00"),
    (WRONG, "10:22:00"),
    (payment(5, "ACC-0003", "11:00:00", 60.0, "RESTAURANT"), "11:00:40"),
    (payment(6, "ACC-0003", "11:00:10", 70.0, "RESTAURANT"), "11:00:40"),
    (payment(7, "ACC-0003", "11:00:20", 80.0, "RESTAURANT"), "11:00:40"),
    (payment(8, "ACC-0003", "11:00:30", 90.0, "RESTAURANT", LONDON), "11:00:50"),
]

#: File name, folder hour and lines; the second file repeats the first.
ARCHIVE = [
    ("a", 10, [FIRST, ABROAD, BROKEN]),
    ("b", 10, [BROKEN, FIRST, ABROAD]),
    ("c", 12, [FIRST, EARLY]),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    at = lambda time: datetime.fromisoformat(f"{DAY}T{time}+00:00")
    rows = [(i, "t", 0, b"ACC-0001", text.encode(), at(time)) for i, (text, time) in enumerate(TOPIC)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/txn_messages.parquet")
    lines = [(f, i, text, 2025, 9, 15, hour) for f, hour, texts in ARCHIVE for i, text in enumerate(texts)]
    spark.createDataFrame(lines, ARCHIVE_SCHEMA).write.parquet(f"{folder}/archive_lines.parquet")
    return folder


def by(df, key, *columns):
    return {r[key]: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in df.collect()}


def test_decoding_keeps_unreadable_texts(spark, stored):
    rows = by(transactions.parse_transactions(spark, stored), "msg_offset", "is_parsed", "value_text", "country", "amount")
    assert len(rows) == len(TOPIC)
    assert rows[4] == (False, BROKEN, None, None)
    assert rows[5] == (True, WRONG, "USA", 0.0)


def test_rejected_messages_per_rule(spark, stored):
    rows = transactions.quarantine_report(spark, stored).collect()
    assert {(str(r.arrival_date), r.rule, r.messages, r.share_pct) for r in rows} == {
        (DAY, "not_json", 1, 10.0), (DAY, "bad_amount", 1, 10.0), (DAY, "bad_country", 1, 10.0),
    }


def test_late_message_is_listed_with_its_lateness(spark, stored):
    # By 10:20 the stream has seen 10:10:00, so its watermark stands at 10:05:00.
    late = by(transactions.late_arrival_audit(spark, stored), "msg_offset", "lateness_s", "arrival_delay_s")
    assert late == {3: (3900.0, 4800.0)}


def test_delivery_delay_per_hour(spark, stored):
    lag = transactions.ingest_lag_by_hour(spark, stored).withColumn("h", F.hour("arrival_hour"))
    assert by(lag, "h", "messages", "p50_delay_s", "p99_delay_s", "max_delay_s", "late_10m", "ahead") == {
        10: (4, 10.0, 4800.0, 4800.0, 1, 0),
        11: (4, 20.0, 40.0, 40.0, 0, 0),
    }


def test_amount_percentiles(spark, stored):
    rows = by(transactions.amount_quantiles_by_category(spark, stored), "category", "transactions", "p50", "p90", "p99")
    assert rows == {"GROCERY": (2, 50.0, 100.0, 100.0), "TRAVEL": (1, 900.0, 900.0, 900.0), "RESTAURANT": (4, 70.0, 90.0, 90.0)}


def test_warehouse_rows_hold_reasons_as_text(spark, stored):
    rows = by(loads.warehouse_load(spark, stored), "transaction_id", "is_fraud", "reasons_json")
    both = '["IMPOSSIBLE_TRAVEL_DETECTED","HIGH_TRANSACTION_AMOUNT"]'
    burst = '["IMPOSSIBLE_TRAVEL_DETECTED","HIGH_VELOCITY_BURST(4_tx_in_10m)"]'
    assert {i: r for i, r in rows.items() if r != (0, "[]")} == {tx_id(2): (0, both), tx_id(8): (1, burst)}
    assert len(rows) == 7


def test_live_alerts_see_one_arrival_minute(spark, stored):
    # All four payments of ACC-0003 arrive in one minute: a burst and a trip.
    assert by(streams.live_alerts_stream(spark, stored), "msg_offset", "transaction_id", "risk_score") == {9: (tx_id(8), 100)}


def test_daily_totals_of_a_stream(spark, stored):
    rows = streams.streaming_daily_totals(spark, stored).collect()
    assert [(str(r.date), r.transactions, r.total_amount, r.high_amount, r.messages_late_1h) for r in rows] == [(DAY, 8, 1450.0, 1, 1)]


def test_stream_diverts_broken_messages(spark, stored):
    rows = by(streams.streaming_quarantine_sink(spark, stored), "msg_offset", "raw_text", "violations")
    assert rows == {4: (BROKEN, ["not_json"]), 5: (WRONG, ["bad_amount", "bad_country"])}


def test_archive_files_written_twice(spark, stored):
    audit = audits.archive_file_audit(spark, stored).withColumn("h", F.hour("folder_time"))
    assert by(audit, "archive_file", "h", "lines", "duplicate_of", "bad_lines", "max_event_lag_h") == {
        "a": (10, 3, "b", 1, 0.0), "b": (10, 3, "a", 1, 0.0), "c": (12, 2, None, 0, 3.0),
    }


def test_replay_takes_the_earliest_line(spark, stored, tmp_path):
    out = str(tmp_path / "replay")
    rows = by(audits.archive_replay(spark, stored, out_dir=out), "transaction_id", "archive_file", "copies")
    assert rows == {tx_id(1): ("a", 3), tx_id(2): ("a", 2), tx_id(3): ("c", 1)}
    rejected = archive.read_quarantine(spark, out).collect()
    assert {(r.archive_file, r.line_no, r.line, *r.violations) for r in rejected} == {("a", 2, BROKEN, "not_json"), ("b", 0, BROKEN, "not_json")}


def test_replay_of_a_time_range(spark, stored):
    later = audits.archive_replay(spark, stored, start=f"{DAY} 11:00:00")
    assert by(later, "transaction_id", "copies") == {tx_id(1): 1, tx_id(3): 1}
    assert audits.archive_replay(spark, stored, end=f"{DAY} 10:00:00").count() == 0


def test_backfill_can_be_repeated_and_exported(spark, stored, tmp_path):
    out = str(tmp_path / "backfill")
    burst = [payment(n, "ACC-0003", f"11:00:0{n}", 10.0, place=LONDON if n == 8 else NEW_YORK) for n in (5, 6, 7, 8)]
    lines = [("a", i, text, 2025, 9, 15, 11) for i, text in enumerate([FIRST, *burst, burst[3]])]
    source = str(tmp_path / "source")
    spark.createDataFrame(lines, ARCHIVE_SCHEMA).write.parquet(f"{source}/archive_lines.parquet")
    for _ in range(2):
        history = loads.archive_backfill_reload(spark, source, out)
        assert by(history, "transaction_id", "is_fraud") == {tx_id(1): 0, tx_id(5): 0, tx_id(6): 0, tx_id(7): 0, tx_id(8): 1}
    alerts = spark.read.parquet(f"{out}/alerts")
    assert [r.transaction_id for r in alerts.collect()] == [tx_id(8)]

    tables = str(tmp_path / "tables")
    history.write.parquet(f"{tables}/txn_history.parquet")
    alerts.write.parquet(f"{tables}/fraud_alerts.parquet")
    counts = by(gold.gold_refresh_export(spark, tables, str(tmp_path / "csv")), "view_name", "row_count")
    assert len(counts) == 7
    assert (counts["kpi_summary"], counts["timeseries_minute"], counts["fraud_by_reason"]) == (1, 2, 2)
    exported = spark.read.option("header", True).csv(str(tmp_path / "csv" / "fraud_by_reason"))
    assert {r.fraud_rule for r in exported.collect()} == {"IMPOSSIBLE_TRAVEL_DETECTED", "HIGH_VELOCITY_BURST(4_tx_in_10m)"}


def test_backfill_without_alerts(spark, stored):
    history = loads.archive_backfill_reload(spark, stored)
    assert by(history, "transaction_id", "risk_score") == {tx_id(1): 0, tx_id(2): 80, tx_id(3): 0}


def test_fraud_model_beats_chance_on_held_out_rows(spark, sf001):
    summary = by(model.fraud_model_train(spark, sf001), "name", "value")
    assert summary["rows"] > 100
    assert summary["area_under_roc"] > 0.7


def test_model_ranks_every_transaction_once(spark, sf001):
    rows = model.fraud_model_scoring(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.fraud_probability, r.transaction_id))
    assert len(rows) == transactions.dedup_transactions(spark, sf001).count()
