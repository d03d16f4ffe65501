"""Streaming aggregates and sinks over the topic: quarantine, running daily
totals and the per-minute series under a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.config import DEFAULT_RULES
from riskline.sources import contract, messages


def checked_stream(msgs: DataFrame) -> DataFrame:
    return contract.check(messages.with_text(msgs))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return contract.quarantined(checked, ("msg_offset", "broker_ts")).select("msg_offset", "broker_ts", "raw_text", "violations")


def start_quarantine_sink(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append messages that break the contract to their own Parquet table
    (the file sink commits each batch once, through the checkpoint)."""
    w = quarantine_rows(checked_stream(msgs)).writeStream.format("parquet").option("path", path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def daily_totals(valid: DataFrame, high_amount: float = DEFAULT_RULES.high_amount) -> DataFrame:
    """Per UTC event date: transactions, amount, high amounts and messages
    delivered more than an hour after their event time.  No watermark: a
    late message still updates its own day, and the state is one row per
    day."""
    late = F.col("broker_ts") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    return valid.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").cast("decimal(20,6)")).alias("total_amount"),
        F.count_if(F.col("amount") >= high_amount).alias("high_amount"),
        F.count_if(late).alias("messages_late_1h"),
    )


def final_daily_totals(df: DataFrame) -> DataFrame:
    return df.select(
        "date",
        F.col("transactions").cast("bigint"),
        F.col("total_amount").cast("double"),
        F.col("high_amount").cast("bigint"),
        F.col("messages_late_1h").cast("bigint"),
    )


def start_daily_totals(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the running totals table at ``path`` current after every
    micro-batch (complete output, rewritten by each batch)."""
    valid = contract.valid(checked_stream(msgs), ("msg_offset", "broker_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        final_daily_totals(batch).write.mode("overwrite").parquet(path)

    w = daily_totals(valid).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def minute_series(valid: DataFrame, high_amount: float = DEFAULT_RULES.high_amount) -> DataFrame:
    """Per event-time minute: transactions, amount and high amounts."""
    return valid.groupBy(F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").cast("decimal(20,6)")).alias("total_amount"),
        F.count_if(F.col("amount") >= high_amount).alias("high_amount"),
    )


def final_minute_series(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("w.start").alias("time_minute"),
        F.col("transactions").cast("bigint"),
        F.col("total_amount").cast("double"),
        F.col("high_amount").cast("bigint"),
    )


def start_minute_series(msgs: DataFrame, path: str, checkpoint: str, delay: str = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Emit each minute once its window closes behind the watermark
    (append mode); messages whose window already closed are dropped."""
    valid = contract.valid(checked_stream(msgs), ("msg_offset", "broker_ts")).withWatermark("event_time", delay)
    out = final_minute_series(minute_series(valid))
    w = out.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
