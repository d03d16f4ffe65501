"""Streams under an arrival-minute watermark: against their reference SQL, and
with small and large triggers and restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import event, topic_rows
from riskline.plans import stream_sql, streams
from riskline.streaming import arrivals, stateful
from test_gold_oracle import same
from test_topic_oracle import duck

JOBS = [
    (streams.streaming_minute_timeseries, stream_sql.MINUTE_SERIES_SQL),
    (streams.streaming_dedup_transactions, stream_sql.ON_TIME_DELIVERIES_SQL),
    (streams.account_state_snapshot, stream_sql.ACCOUNT_STATE_SQL),
    (streams.stateful_vs_batch_drift, stream_sql.SCORE_DRIFT_SQL),
]


def same_rows(df, cols, want):
    assert df.columns == cols
    have = [tuple(r) for r in df.collect()]
    assert len(have) == len(want)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    for h, w in zip(sorted(have, key=key), sorted(want, key=key)):
        for c, x, y in zip(cols, h, w):
            assert same(x, y, c), (c, h, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    cols, want = duck(path, sql)
    assert want
    same_rows(job(spark, path), cols, want)


# Made-up deliveries: (arrival, [(id, event time)]).  Id 2 comes twice, 10:57 is
# late at 11:04, and the arrival minute 11:04 spans two files.
DELIVERIES = [
    ("11:00:10", [(1, "11:00:00"), (2, "11:00:05")]),
    ("11:04:10", [(2, "11:00:05"), (3, "11:04:00")]),
    ("11:04:50", [(4, "10:54:59"), (5, "10:59:10")]),
    ("11:20:10", [(6, "11:20:00"), (7, "10:59:30")]),
    ("11:21:10", [(8, "11:14:59"), (9, "11:15:00"), (6, "11:20:00")]),
]
SERIES = {("10:59", 2), ("11:00", 3), ("11:04", 1), ("11:15", 1), ("11:20", 2)}
KEPT = {1, 2, 3, 5, 6, 7, 9}


def add_files(spark, folder, deliveries, first=0):
    for i, (arrival, sent) in enumerate(deliveries, first):
        values = [event(transaction_id=f"00000000-0000-4000-8000-{n:012d}", timestamp=f"2025-09-15T{t}Z") for n, t in sent]
        df = topic_rows(spark, values, f"2025-09-15 {arrival}").withColumn("msg_offset", F.col("msg_offset") + 10 * i)
        path = os.path.join(folder, f"part={i}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i * 10, 1_000_000 + i * 10))


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_triggers_and_restarts_change_nothing(spark, tmp_path, per_trigger):
    topic = str(tmp_path / "topic")
    for start, part in ((0, DELIVERIES[:3]), (3, DELIVERIES[3:])):  # the second run restarts both streams
        add_files(spark, topic, part, start)
        schema = spark.read.parquet(topic).schema
        source = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(topic)
        for run, name in ((arrivals.start_minute_series, "series"), (arrivals.start_deliveries, "kept")):
            out = str(tmp_path / name)
            run(source(), out, out + "_checkpoint", available_now=True).awaitTermination()
        kept, places = str(tmp_path / "kept"), str(tmp_path / "places")
        arrivals.start_last_places(arrivals.kept_stream(spark, kept), places, available_now=True).awaitTermination()

    series = arrivals.read_minute_series(spark, str(tmp_path / "series")).collect()
    assert {(r.time_minute.strftime("%H:%M"), r.transactions) for r in series} == SERIES and len(series) == len(SERIES)
    rows = arrivals.read_deliveries(spark, kept).collect()
    assert sorted(int(r.transaction_id[-12:]) for r in rows) == sorted(KEPT)
    state = arrivals.account_state(spark, kept, places).collect()
    assert [(int(r.last_transaction_id[-12:]), [int(i[-12:]) for i in r.recent_transaction_ids]) for r in state] == [(6, [9, 6])]


def test_closed_minutes_are_written_once(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    add_files(spark, topic, DELIVERIES)
    source = spark.readStream.schema(spark.read.parquet(topic).schema).option("maxFilesPerTrigger", 1).parquet(topic)
    arrivals.start_minute_series(source, out, out + "_checkpoint", available_now=True).awaitTermination()
    closed = spark.read.parquet(out + "/series").where("closed").collect()
    assert sorted((r.time_minute.strftime("%H:%M"), r.transactions) for r in closed) == [("10:59", 2), ("11:00", 3), ("11:04", 1)]


class Account:
    """State of an account that has none yet."""

    exists = False

    def update(self, value):
        self.left = value


def test_an_account_leaves_in_one_frame_however_many_minutes_it_spans():
    # Made-up transactions, one a minute; the last one arrives after a later one.
    n, minute = 500, 60_000_000
    us = [i * minute for i in range(n - 1)] + [(n - 3) * minute + 1]
    rows = {"transaction_id": [f"t{i}" for i in range(n)], "us": us, "amount": 1.0, "latitude": [float(i) for i in range(n)], "longitude": 0.0}
    df = pd.DataFrame(rows | {"minute": [i * minute for i in range(n)], "mark": [t - 5 * minute for t in us]})
    account = Account()
    frames = list(stateful._by_arrival(10 * minute)(("a",), iter([df[:200], df[200:]]), account))
    assert len(frames) == 1 and len(frames[0]) == n
    got = frames[0].set_index("transaction_id")
    assert pd.isna(got.prev_us["t0"]) and got.prev_us["t1":"t498"].tolist() == us[: n - 2]
    assert got.prev_lat["t499"] == n - 3  # not the one that came before it
    assert got.velocity_count[["t0", "t5", "t10", "t498", "t499"]].tolist() == [1, 6, 11, 11, 11]
    assert len(account.left[0]) < 20
