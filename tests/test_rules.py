import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import tx_frame
from riskline.config import RuleConfig
from riskline.operators import features, scoring


def score_rows(spark, rows):
    df = spark.createDataFrame(rows, "travel boolean, velocity_count bigint, amount double")
    df = df.withColumn("speed_kmh", F.when(F.col("travel"), 1000.0).otherwise(0.0)).withColumn(
        "distance_km", F.when(F.col("travel"), 1000.0).otherwise(0.0)
    )
    return scoring.with_rule_score(df).select("risk_score", "is_fraud", "reasons").collect()


def test_score_truth_table(spark):
    rows = [
        (False, 3, 799.99), (False, 3, 800.0), (False, 4, 799.99), (False, 4, 800.0),
        (True, 3, 799.99), (True, 3, 800.0), (True, 4, 799.99), (True, 4, 800.0),
    ]
    got = [(r.risk_score, r.is_fraud, r.reasons) for r in score_rows(spark, rows)]
    b = "HIGH_VELOCITY_BURST(4_tx_in_10m)"
    t = "IMPOSSIBLE_TRAVEL_DETECTED"
    a = "HIGH_TRANSACTION_AMOUNT"
    assert got == [
        (0, 0, []), (20, 0, [a]), (40, 0, [b]), (60, 0, [b, a]),
        (60, 0, [t]), (80, 0, [t, a]), (100, 1, [t, b]), (100, 1, [t, b, a]),
    ]


LEGS = [
    ("ny_london_fast", (40.7128, -74.006), (51.5074, -0.1278), 6 * 3600 + 57 * 60, True),
    ("ny_london_slow", (40.7128, -74.006), (51.5074, -0.1278), 7 * 3600, False),
    ("london_madrid_zero", (51.5074, -0.1278), (40.4168, -3.7038), 0, True),
    ("short", (0.0, 0.0), (0.0, 1.34), 60, False),
    ("over_floor", (0.0, 0.0), (0.0, 1.35), 60, True),
    ("date_line", (0.0, 179.5), (0.0, -179.5), 60, False),
    ("antipodes", (2.5, 0.0), (-2.5, 180.0), 26 * 3600, False),
]


@pytest.mark.parametrize("name,a,b,gap,flag", LEGS)
def test_travel_cases(spark, name, a, b, gap, flag):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    t1 = t0 + dt.timedelta(seconds=gap)
    rows = [("00000000-0000-4000-8000-000000000001", "ACC-1", str(t0), *a), ("00000000-0000-4000-8000-000000000002", "ACC-1", str(t1), *b)]
    seq = features.account_sequence(tx_frame(spark, rows))
    legs = scoring.with_legs(seq).withColumn("flag", scoring.travel_flag()).orderBy("event_time").collect()
    assert legs[0].distance_km == 0 and legs[0].speed_kmh == 0 and legs[0].flag is False
    assert legs[1].flag is flag
    assert legs[1].distance_km == legs[1].distance_km  # not NaN
    if name == "antipodes":
        assert abs(legs[1].distance_km - 20015.087) < 0.01
    if name.startswith("ny_london"):
        assert abs(legs[1].distance_km - 5570.222) < 0.01


def test_home_away_home_flags_both(spark):
    rows = [
        ("00000000-0000-4000-8000-000000000001", "ACC-1", "2025-01-01 10:00:00", 40.7128, -74.006),
        ("00000000-0000-4000-8000-000000000002", "ACC-1", "2025-01-01 10:01:00", 51.5074, -0.1278),
        ("00000000-0000-4000-8000-000000000003", "ACC-1", "2025-01-01 10:02:00", 40.7128, -74.006),
    ]
    seq = scoring.with_legs(features.account_sequence(tx_frame(spark, rows)))
    flags = [r.f for r in seq.withColumn("f", scoring.travel_flag()).orderBy("event_time").collect()]
    assert flags == [False, True, True]


def test_velocity_edges(spark):
    rows = [
        ("a1", "A", "2025-01-01 10:00:58", 0, 0), ("a2", "A", "2025-01-01 10:00:59", 0, 0),
        ("a3", "A", "2025-01-01 10:01:01", 0, 0), ("a4", "A", "2025-01-01 10:01:02", 0, 0),
    ]
    cfg = RuleConfig(lookback_s=60, slice_s=60)
    seq = features.burst_size(features.account_sequence(tx_frame(spark, rows), cfg), cfg)
    got = seq.orderBy("event_time").select("velocity_count", "burst_size").collect()
    assert [r.velocity_count for r in got] == [1, 2, 3, 4]
    assert [r.burst_size for r in got] == [4, 4, 4, 4]
    tumbling = features.tumbling_counts(tx_frame(spark, rows), 60).orderBy("event_time").collect()
    assert [r.bucket_count for r in tumbling] == [2, 2, 2, 2]


def test_velocity_ties_and_bounds(spark):
    rows = [(f"b{i}", "B", "2025-01-01 10:00:00", 0, 0) for i in range(5)]
    rows += [("c1", "C", "2025-01-01 10:00:00", 0, 0), ("c2", "C", "2025-01-01 10:10:00", 0, 0)]
    rows += [("d1", "D", "2025-01-01 10:00:00", 0, 0), ("d2", "D", "2025-01-01 10:10:00.000001", 0, 0)]
    seq = features.account_sequence(tx_frame(spark, rows)).orderBy("account_id", "event_time", "transaction_id").collect()
    got = {r.transaction_id: r.velocity_count for r in seq}
    assert [got[f"b{i}"] for i in range(5)] == [5] * 5
    assert (got["c1"], got["c2"]) == (1, 2)
    assert (got["d1"], got["d2"]) == (1, 1)


def test_sliced_windows_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = []
    for acc in ("HOT", "B", "C"):
        n = 400 if acc == "HOT" else 60
        t = 1_735_689_600.0
        for i in range(n):
            t += rnd.choice([0, 0, 1, 30, 200, 599, 600, 601, 1800, 4000])
            rows.append((f"{acc}-{i:05d}", acc, t, rnd.uniform(-60, 60), rnd.uniform(-170, 170), rnd.uniform(1, 1000), f"D{rnd.randint(0, 6)}"))
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, ts double, latitude double, longitude double, amount double, device_id string")
    df = df.withColumn("event_time", F.timestamp_micros((F.col("ts") * 1_000_000).cast("long"))).drop("ts")
    df = df.withColumn("city", F.lit("X")).withColumn("country", F.lit("XX"))
    cfg = RuleConfig(slice_s=900)
    got = features.unknown_device(features.burst_size(features.account_sequence(df, cfg), cfg))
    got = features.episodes(got, cfg)
    w = Window.partitionBy("account_id").orderBy("event_time", "transaction_id")
    us = F.unix_micros("event_time")
    plain = df.withColumn("_us", us).select(
        "transaction_id",
        F.lag("latitude").over(w).alias("p_lat"),
        F.lag("event_time").over(w).alias("p_time"),
        F.count(F.lit(1)).over(Window.partitionBy("account_id").orderBy("_us").rangeBetween(-600_000_000, 0)).alias("p_vel"),
        (F.row_number().over(Window.partitionBy("account_id", "device_id").orderBy("event_time", "transaction_id")) == 1).alias("_first_dev"),
        (F.row_number().over(w) > 1).alias("_not_first"),
    )
    plain = plain.withColumn("p_unknown", F.col("_first_dev") & F.col("_not_first"))
    j = got.join(plain, "transaction_id")
    bad = j.where(
        ~F.col("prev_lat").eqNullSafe(F.col("p_lat"))
        | ~F.col("prev_time").eqNullSafe(F.col("p_time"))
        | (F.col("velocity_count") != F.col("p_vel"))
        | (F.col("is_unknown_device") != F.col("p_unknown"))
    )
    assert j.count() == len(rows)
    assert bad.count() == 0
    # burst size: brute force over the collected rows
    local = sorted((r.account_id, r.event_us, r.transaction_id, r.velocity_count, r.burst_size, r.episode_start_us) for r in got.collect())
    by_acc = {}
    for r in local:
        by_acc.setdefault(r[0], []).append(r)
    for acc, rs in by_acc.items():
        start = None
        prev_us = None
        for r in rs:
            want = max(x[3] for x in rs if r[1] <= x[1] <= r[1] + 600_000_000)
            assert r[4] == want
            if prev_us is None or r[1] - prev_us > 600_000_000:
                start = r[1]
            assert r[5] == start
            prev_us = r[1]


def test_slices_hand_on_place_and_time_only(spark, tmp_path):
    # One row an hour; a row without a time is in no slice and hands nothing on.
    sent = [("a", "ACC-1", "2025-01-01 10:00:00", 1, 1), ("b", "ACC-1", "2025-01-01 11:00:00", 2, 2), ("c", "ACC-1", None, 3, 3), ("d", None, "2025-01-01 12:00:00", 4, 4)]
    tx_frame(spark, sent).write.parquet(f"{tmp_path}/tx")
    seq = features.account_sequence(spark.read.parquet(f"{tmp_path}/tx"))
    assert {(r.transaction_id, r.prev_lat, r.velocity_count) for r in seq.collect()} == {("a", None, 1), ("b", 1.0, 1), ("d", None, 1)}
    plan = seq._jdf.queryExecution().optimizedPlan().toString()
    carried = plan[plan.index("max_by") :]
    assert "amount" not in carried[: carried.index("Relation")]
