"""Run folders, ranks, strict messages, written tables and merges, against
rows worked out by hand."""

import json

from pyspark.sql import functions as F

from helpers import checked, event, tx_frame
from riskline.functions.percentiles import exact_percentiles
from riskline.operators.graph import ring_members
from riskline.operators.model import ranked
from riskline.plans.loads import merge_history, score_transactions
from riskline.session import run_dir
from riskline.sources.archive import folders_in_range
from riskline.sources.publish import keyed_messages, write_messages
from riskline.sources.store import read_history, write_alerts, write_history


def test_run_folders_do_not_nest(spark):
    assert len({len(run_dir(spark, "job")) for _ in range(300)}) == 1


def test_ranks_are_gapless_with_all_columns_written(spark, tmp_path):
    rows = spark.range(50000).select(
        F.col("id").cast("string").alias("transaction_id"), (F.xxhash64("id") % 1000 / 1000).alias("fraud_probability"), F.lit("x").alias("other")
    )
    ranked(rows, 16).write.parquet(str(tmp_path / "r"))
    got = spark.read.parquet(str(tmp_path / "r")).agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(got) == (1, 50000, 50000)


def test_percentiles_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1, 10001).select(F.lit("g").alias("g"), F.col("id").alias("v"))
        assert tuple(exact_percentiles(rows, "g", "v", {"p50": 0.5, "p99": 0.99}, 16).first()) == ("g", 5000, 9900)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_only_one_whole_object_is_a_message(spark):
    good = json.dumps(event())
    # Deliberately corrupted texts, made up for the test.
    texts = [good, f" {good}\n", good + " xyz", good + good, good + "," + good, good + "]", '{"amount":1,"amount":2}']
    found = [list(r.violations) for r in checked(spark, texts).orderBy("msg_offset").collect()]
    assert found == [[], []] + [["not_json"]] * 5


def test_line_feed_in_ids_is_rejected(spark):
    rows = checked(spark, [event(account_id="ACC-1234\n"), event(transaction_id=event()["transaction_id"] + "\n")])
    assert [list(r.violations) for r in rows.orderBy("msg_offset").collect()] == [["bad_account_id"], ["bad_uuid"]]


def scored(spark, rows):
    df = tx_frame(spark, rows)
    return score_transactions(df.withColumns({"currency": F.lit("USD"), "merchant_id": F.lit("MER-1")}))


def test_merge_moves_a_row_to_another_month_once(spark, tmp_path):
    table = str(tmp_path / "history")
    old = scored(spark, [("a", "ACC-1", "2025-01-10 10:00:00", 0, 0), ("b", "ACC-1", "2025-02-10 10:00:00", 0, 0)])
    write_history(old.withColumn("source", F.lit("stored")), table, mode="overwrite")
    new = scored(spark, [("a", "ACC-1", "2025-02-11 10:00:00", 0, 0)])
    for _ in range(2):
        merged = merge_history(spark, table, new)
        got = sorted((r.transaction_id, r.yyyymm, r.source) for r in merged.collect())
        assert got == [("a", 202502, "scored"), ("b", 202502, "stored")]
        assert merged.where("processed_at is null").count() == 0


def test_written_tables_carry_load_times(spark, tmp_path):
    rows = scored(spark, [("a", "ACC-1", "2025-01-10 10:00:00", 0, 0)])
    write_history(rows, str(tmp_path / "h"))
    write_alerts(rows, str(tmp_path / "a"))
    assert read_history(spark, str(tmp_path / "h")).first().processed_at is not None
    assert read_history(spark, str(tmp_path / "a")).first().created_at is not None


def test_archive_range_bounds_every_folder_level_at_the_scan(spark, tmp_path):
    rows = [(2025, m, d, h) for m in (5, 6) for d in (1, 9) for h in (0, 23)]
    spark.createDataFrame(rows, "year int, month int, day int, hour int").write.parquet(str(tmp_path / "l"))
    kept = folders_in_range(spark.read.parquet(str(tmp_path / "l")), "2025-05-09T23:00:00", "2025-06-09T00:00:00")
    assert sorted(tuple(r) for r in kept.collect()) == [(2025, 5, 9, 23), (2025, 6, 1, 0), (2025, 6, 1, 23)]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = kept.select("*")._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :].split("ReadSchema")[0]
    assert all(f"({name}," in pushed for name in ("year", "month", "day", "hour"))


def test_device_rings(spark):
    rows = [(str(i), f"ACC-{a}", f"2025-01-10 10:00:0{i}", 0, 0, 1.0, d) for i, (a, d) in enumerate([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z")])]
    got = {r.account_id: (r.ring_id, r.ring_accounts, r.ring_devices) for r in ring_members(tx_frame(spark, rows)).collect()}
    assert got == {f"ACC-{a}": ("ACC-1", 3, 2) for a in (1, 2, 3)}


def test_a_long_chain_of_shared_devices_is_one_ring(spark):
    links = [(f"ACC-{i:04}", f"d{d}") for i in range(60) for d in (i, i + 1)]
    rows = [(str(k), a, "2025-01-10 10:00:00", 0, 0, 1.0, d) for k, (a, d) in enumerate(links)]
    got = ring_members(tx_frame(spark, rows)).collect()
    assert {(r.ring_id, r.ring_accounts, r.ring_devices) for r in got} == {("ACC-0000", 60, 59)}
    assert len(got) == 60


def test_stateful_features_match_event_order_over_batches(spark, tmp_path):
    from riskline.streaming.stateful import stateful_features

    source = str(tmp_path / "in")
    schema = "msg_offset bigint, transaction_id string, account_id string, event_time timestamp, amount double, latitude double, longitude double"
    minutes = [[0, 2, 4, 14], [10]]  # the second batch holds a row four minutes late
    for batch in minutes:
        rows = [(m, f"t{m:02}", "ACC-1", m) for m in batch]
        df = spark.createDataFrame(rows, "msg_offset bigint, transaction_id string, account_id string, m int")
        df = df.select("msg_offset", "transaction_id", "account_id", F.timestamp_seconds(F.col("m") * 60 + 1_700_000_000).alias("event_time"),
                       F.lit(1.0).alias("amount"), F.col("m").cast("double").alias("latitude"), F.lit(0.0).alias("longitude"))
        df.coalesce(1).write.mode("append").parquet(source)
        stream = stateful_features(spark.readStream.schema(schema).parquet(source))
        query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                 .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
        query.awaitTermination()
    got = {r.msg_offset: (r.prev_lat, r.velocity_count) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got[10] == (4.0, 4)
    assert got[14] == (4.0, 2)


def test_stateful_stream_survives_a_row_older_than_its_accounts_expiry(spark, tmp_path):
    from riskline.streaming.stateful import stateful_features

    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    columns = "msg_offset bigint, transaction_id string, account_id string, h bigint"
    for batch in ([(0, "a", "ACC-1", 0)], [(1, "b", "ACC-2", 96)], [(2, "c", "ACC-1", 30), (3, "d", "ACC-2", 97)]):
        rows = spark.createDataFrame(batch, columns).withColumn("event_time", F.timestamp_seconds(F.col("h") * 3600 + 1_700_000_000)).drop("h")
        rows = rows.select("*", *[F.lit(1.0).alias(c) for c in ("amount", "latitude", "longitude")])
        rows.coalesce(1).write.mode("append").parquet(source)
        query = stateful_features(spark.readStream.schema(rows.schema).parquet(source)).writeStream.format("parquet")
        query = query.option("path", out).option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
        query.awaitTermination()
    kept = {r.transaction_id for r in spark.read.parquet(out).collect()}
    assert {"a", "b", "d"} <= kept


def test_published_messages_keep_account_order(spark, tmp_path):
    rows = [event(transaction_id=f"5d781ac8-f90d-4a03-88b1-a0000000{i:04}", timestamp=f"2025-09-15T00:{i:02}:00Z") for i in range(9, -1, -1)]
    from riskline.sources import contract

    messages = keyed_messages(contract.valid(checked(spark, rows)))
    write_messages(messages, str(tmp_path / "m"))
    got = spark.read.json(str(tmp_path / "m")).orderBy("seq").collect()
    assert [json.loads(r.value)["timestamp"][14:16] for r in got] == [f"{i:02}" for i in range(10)]
    assert len({r.partition_id for r in got}) == 1
