import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from helpers import event, topic_rows
from riskline.sources import messages
from riskline.streaming import aggregates, archive, live
from riskline.streaming.replay import with_minute_watermark
from riskline.sources import contract


def minute_batches(spark, folder, batches):
    """Write one Parquet file per arrival minute, with rising modification
    times, so a file stream reads them one per micro-batch."""
    offset = 0
    for i, (broker, times) in enumerate(batches):
        vals = [event(transaction_id=f"00000000-0000-4000-8000-{offset + k:012d}", timestamp=t) for k, t in enumerate(times)]
        df = topic_rows(spark, vals, broker).withColumn("msg_offset", F.col("msg_offset") + offset)
        path = os.path.join(folder, f"batch={i:03d}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i * 10, 1_000_000 + i * 10))
        offset += len(vals)


BATCHES = [
    ("2025-09-15 11:00:10", ["2025-09-15T11:00:00Z", "2025-09-15T11:00:05Z"]),
    ("2025-09-15 11:01:10", ["2025-09-15T11:01:00Z"]),
    ("2025-09-15 11:02:10", ["2025-09-15T09:00:00Z", "2025-09-15T10:57:30Z", "2025-09-15T11:02:00Z"]),
    ("2025-09-15 11:20:10", ["2025-09-15T11:20:00Z"]),
    ("2025-09-15 11:30:10", ["2025-09-15T11:10:00Z", "2025-09-15T11:29:00Z"]),
]


def test_minute_series_stream_matches_arrival_minute_replay(spark):
    root = tempfile.mkdtemp(prefix="riskline-stream-")
    src_dir = os.path.join(root, "topic")
    minute_batches(spark, src_dir, BATCHES)
    rows = spark.read.parquet(src_dir)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(src_dir)
    q = aggregates.start_minute_series(stream, os.path.join(root, "out"), os.path.join(root, "cp"))
    q.processAllAvailable()
    q.stop()
    got = {(r.time_minute, r.transactions) for r in spark.read.parquet(os.path.join(root, "out")).collect()}
    minute = lambda h, m: dt.datetime(2025, 9, 15, h, m)
    # The stream emits a minute once the watermark, 11:24 at last, passes its
    # end.  It drops late rows by the watermark of the batch before: 09:00 goes
    # and 10:57:30 stays, and so does 11:10, which came when that was 10:57.
    assert got == {(minute(10, 57), 1), (minute(11, 0), 2), (minute(11, 1), 1), (minute(11, 2), 1), (minute(11, 10), 1), (minute(11, 20), 1)}

    # By arrival minutes, the 11:10 row is late as well: 11:20 came before it.
    valid = contract.valid(contract.check(messages.with_text(rows)), ("msg_offset", "broker_ts"))
    end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 MINUTE")
    late = with_minute_watermark(valid, 300).where(end <= F.col("watermark"))
    assert {r.event_time for r in late.collect()} == {minute(9, 0), minute(11, 10)}


def test_live_job_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="riskline-live-")
    src_dir = os.path.join(root, "topic")
    minute_batches(spark, src_dir, BATCHES[:3])
    schema = spark.read.parquet(src_dir).schema
    out = os.path.join(root, "out")
    cp = os.path.join(root, "cp")
    q = live.start_live_scoring(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src_dir), out, cp)
    q.processAllAvailable()
    q.stop()
    minute_batches_more = BATCHES[3:]
    offset = sum(len(b[1]) for b in BATCHES[:3])
    for i, (broker, times) in enumerate(minute_batches_more):
        vals = [event(transaction_id=f"00000000-0000-4000-8000-{offset + k:012d}", timestamp=t) for k, t in enumerate(times)]
        df = topic_rows(spark, vals, broker).withColumn("msg_offset", F.col("msg_offset") + offset)
        df.coalesce(1).write.parquet(os.path.join(src_dir, f"batch={3 + i:03d}"))
        offset += len(vals)
    q = live.start_live_scoring(spark.readStream.schema(schema).parquet(src_dir), out, cp)
    q.processAllAvailable()
    q.stop()
    hist = live.read_output(spark, out, "history")
    assert hist.count() == offset
    assert hist.select("msg_offset").distinct().count() == offset
    # one minute's rows only see each other: the 11:02 batch has three rows of one account
    counts = {r.msg_offset: r.velocity_count for r in hist.collect()}
    assert counts[3] == 3 and counts[0] == 2


def test_archive_round_trip(spark):
    root = tempfile.mkdtemp(prefix="riskline-archive-")
    vals = [event(), "{broken\nacross lines", event(amount=0)]
    df = topic_rows(spark, vals, "2025-09-15 11:00:10")
    src = os.path.join(root, "topic")
    df.write.parquet(src)
    stream = messages.topic_stream(spark, src)
    out = os.path.join(root, "archive")
    q = archive.start_archive(stream, out, os.path.join(root, "cp"), available_now=True, max_lines=2)
    q.awaitTermination()
    back = spark.read.text(os.path.join(out, "transactions"))
    lines = sorted(r.value for r in back.collect())
    assert lines == sorted(r.line for r in archive.read_ledger(spark, out).collect())
    assert "{broken across lines" in lines and len(lines) == 3
    assert {(r.year, r.month, r.day, r.hour) for r in back.select("year", "month", "day", "hour").collect()} == {(2025, 9, 15, 11)}
    assert any("month=09" in p for p, _, _ in os.walk(out))


def test_a_batch_reads_its_source_once(spark, tmp_path, monkeypatch):
    values = [event(), event(transaction_id="00000000-0000-4000-8000-000000000001"), "{broken"]
    source = topic_rows(spark, values)
    asked, is_empty = [], type(source).isEmpty
    monkeypatch.setattr(type(source), "isEmpty", lambda df: asked.append(df.is_cached) or is_empty(df))
    live.batch_writer(str(tmp_path))(source, 0)
    assert asked == [True]  # kept rows answer whether the batch is empty
    assert live.read_output(spark, str(tmp_path), "history").count() == 2
    rejected = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert [(r.msg_offset, r.raw_text, r.violations) for r in rejected] == [(2, "{broken", ["not_json"])]


def test_an_empty_batch_writes_nothing(spark, tmp_path):
    live.batch_writer(str(tmp_path))(topic_rows(spark, [event()]).where("msg_offset < 0"), 0)
    assert os.listdir(tmp_path) == []
