"""Streaming jobs over a stored topic, run until caught up.

Each job starts a Structured Streaming query with its checkpoint and output
in a new run folder under the session's checkpoint root, waits until the
available messages are processed, and returns the output table.  The same
``start_*`` functions run continuously against Kafka (see
:func:`riskline.sources.messages.kafka_stream`).

The per-minute series, the de-duplication and the jobs built on it follow
:mod:`riskline.streaming.arrivals`, so their rows don't depend on the size of
the triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.plans.transactions import scored_history
from riskline.session import run_dir, utc
from riskline.sources import messages, tables
from riskline.streaming import aggregates, archive, arrivals, live, stateful


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc(spark)
    return messages.topic_stream(spark, tables.table_path(tables_dir, tables.TOPIC))


def live_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job as coded: per-batch scoring, history then alerts."""
    utc(spark)
    out = live.run_live_job(spark, tables.table_path(tables_dir, tables.TOPIC), run_dir(spark, "live_scoring"))
    return live.read_output(spark, out, "history").select(*live.LIVE_HISTORY)


def live_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert side of the live job."""
    utc(spark)
    out = live.run_live_job(spark, tables.table_path(tables_dir, tables.TOPIC), run_dir(spark, "live_scoring"))
    return live.read_output(spark, out, "alerts").select(
        "msg_offset", "batch_minute", "alert_id", "transaction_id", "account_id", "timestamp", "amount", "risk_score", "reasons", "latitude", "longitude"
    )


def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message as raw text in hourly ingest-time folders."""
    utc(spark)
    out = archive.run_archive_job(spark, tables.table_path(tables_dir, tables.TOPIC), run_dir(spark, "archive"))
    return archive.read_ledger(spark, out)


def streaming_quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divert messages breaking the contract to a quarantine table."""
    src = _topic(spark, tables_dir)
    out = run_dir(spark, "quarantine")
    q = aggregates.start_quarantine_sink(src, f"{out}/table", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def streaming_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-day totals, updated every micro-batch."""
    src = _topic(spark, tables_dir)
    out = run_dir(spark, "daily_totals")
    q = aggregates.start_daily_totals(src, f"{out}/table", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def streaming_minute_timeseries(spark: SparkSession, tables_dir: str, delay_s: int = arrivals.DELAY_S) -> DataFrame:
    """Per-minute series with a five-minute watermark over arrival minutes."""
    src, out = _topic(spark, tables_dir), run_dir(spark, "minute_series")
    arrivals.start_minute_series(src, out, f"{out}/_checkpoint", delay_s, available_now=True).awaitTermination()
    return arrivals.read_minute_series(spark, out)


def _deliveries(spark: SparkSession, tables_dir: str, delay_s: int) -> str:
    src, out = _topic(spark, tables_dir), run_dir(spark, "deliveries")
    arrivals.start_deliveries(src, out, f"{out}/_checkpoint", delay_s, available_now=True).awaitTermination()
    return out


def streaming_dedup_transactions(spark: SparkSession, tables_dir: str, delay_s: int = arrivals.DELAY_S) -> DataFrame:
    """First delivery of each transaction that isn't late under a five-minute
    watermark over arrival minutes."""
    kept = arrivals.read_deliveries(spark, _deliveries(spark, tables_dir, delay_s))
    return kept.select("transaction_id", "msg_offset", "account_id", "event_time", "amount")


def account_state_snapshot(spark: SparkSession, tables_dir: str, delay_s: int = arrivals.DELAY_S) -> DataFrame:
    """What the stream knows of each account once it has caught up: its last
    place and time, and the transactions that a trailing count may need."""
    out = _deliveries(spark, tables_dir, delay_s)
    checkpoint = f"{out}/_places"
    arrivals.start_last_places(arrivals.kept_stream(spark, out), checkpoint, available_now=True).awaitTermination()
    return arrivals.account_state(spark, out, checkpoint, delay_s)


def score_drift(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Transactions of ``batch`` that ``stream`` judged otherwise or not at
    all.  Both have ``transaction_id``, ``risk_score``, ``is_fraud`` and
    ``reasons``."""
    judged = ("risk_score", "is_fraud", "reasons")
    other = stream.select("transaction_id", F.struct(*judged).alias("s"))
    both = batch.join(other, "transaction_id", "left").withColumn("dropped_late", F.col("s").isNull())
    return both.where(F.col("dropped_late") | (F.col("s") != F.struct(*judged))).select(
        "transaction_id",
        "account_id",
        "timestamp",
        "dropped_late",
        (F.col("is_fraud") != F.coalesce("s.is_fraud", F.lit(0))).alias("flag_differs"),
        F.col("risk_score").alias("batch_score"),
        F.col("s.risk_score").alias("stream_score"),
        F.col("is_fraud").alias("batch_is_fraud"),
        F.col("s.is_fraud").alias("stream_is_fraud"),
        F.col("reasons").alias("batch_reasons"),
        F.col("s.reasons").alias("stream_reasons"),
    )


def stateful_vs_batch_drift(spark: SparkSession, tables_dir: str, delay_s: int = arrivals.DELAY_S) -> DataFrame:
    """What late and out-of-order delivery changes: transactions that a stream
    with state per account scores otherwise than a batch over the same topic."""
    out = _deliveries(spark, tables_dir, delay_s)
    scores = stateful.arrival_scores(arrivals.kept_stream(spark, out)).writeStream.format("parquet")
    scores = scores.option("path", f"{out}/scores").option("checkpointLocation", f"{out}/_scores").outputMode("append")
    scores.trigger(availableNow=True).start().awaitTermination()
    return score_drift(scored_history(spark, tables_dir), spark.read.parquet(f"{out}/scores"))


def stateful_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the stream with per-account state and a five-minute watermark."""
    from riskline.sources import contract

    src = _topic(spark, tables_dir)
    out = run_dir(spark, "stateful_scoring")
    valid = contract.valid(aggregates.checked_stream(src), ("msg_offset", "broker_ts"))
    scored = stateful.stateful_scores(valid)
    q = (
        scored.writeStream.format("parquet")
        .option("path", f"{out}/history")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/history")
