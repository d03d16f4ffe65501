"""Streams whose watermark follows the arrival minute of their messages.

A message is late when it lies behind the latest event time of all earlier
arrival minutes, minus a delay.  Spark's own watermark moves once per
micro-batch, so its late rows depend on how many messages a trigger takes.
Here the latest event time per arrival minute is part of the stream's state,
so one large trigger and many small ones keep the same messages, as long as
the topic is read in the order of its log.

Every micro-batch writes its state and its output into folders of its own
number and reads the state that the batch before it wrote.  A retried batch
replaces its own folders, and a restart from the checkpoint goes on where the
stream stopped.  An output folder therefore belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.config import DEFAULT_RULES
from riskline.operators.dedup import first_delivery
from riskline.sources import contract, messages
from riskline.streaming.aggregates import minute_series

DELAY_S = 300
MINUTES = "batch_minute timestamp, latest timestamp, latest_before timestamp"
SERIES = "time_minute timestamp, transactions bigint, total_amount decimal(30,6), high_amount bigint, closed boolean"
REMEMBERED = "transaction_id string, account_id string, event_time timestamp"


def _left_by_last_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the previous micro-batch wrote; empty for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")


def _written(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write this micro-batch's part of a table and read it back."""
    own = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def _newest(minutes: DataFrame) -> DataFrame:
    return minutes.orderBy(F.desc("batch_minute")).limit(1)


def _advance(valid: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Per arrival minute of this batch: its latest event time and that of all
    earlier minutes.  The state is the newest minute, which may go on in the
    next batch, so the table has one row per minute of the batch."""
    path = f"{out_dir}/minutes"
    last = _newest(_left_by_last_batch(valid.sparkSession, path, batch_id, MINUTES))
    before = F.struct((F.col("batch_minute") - F.expr("INTERVAL 1 MINUTE")).alias("batch_minute"), F.col("latest_before").alias("latest"))
    carried = last.select(F.inline(F.array(before, F.struct("batch_minute", "latest")))).where("latest IS NOT NULL")
    seen = valid.groupBy("batch_minute").agg(F.max("event_time").alias("latest"))
    merged = carried.union(seen).groupBy("batch_minute").agg(F.max("latest").alias("latest"))
    earlier = Window.orderBy("batch_minute").rowsBetween(Window.unboundedPreceding, -1)
    return _written(merged.withColumn("latest_before", F.max("latest").over(earlier)), path, batch_id)


def _watermark(delay_s: int) -> Column:
    return F.col("latest_before") - F.make_interval(secs=F.lit(delay_s))


def _arrivals(batch: DataFrame) -> DataFrame:
    """The batch's valid messages with their arrival minute."""
    valid = contract.valid(contract.check(messages.with_text(batch)), ("msg_offset", "broker_ts"))
    return valid.withColumn("batch_minute", F.date_trunc("minute", "broker_ts"))


def _start(msgs: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_minute_series(
    msgs: DataFrame, out_dir: str, checkpoint: str, delay_s: int = DELAY_S, high_amount: float = DEFAULT_RULES.high_amount, available_now: bool = False
) -> StreamingQuery:
    """Keep the per-minute series under ``out_dir`` current.

    A message is dropped when its event minute ended at or before its
    watermark.  Each event minute is written as closed, once, when no message
    can reach it any more; open minutes are carried from batch to batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = _arrivals(batch).select("batch_minute", "event_time", "amount").persist()
        try:
            minutes = _advance(valid, out_dir, batch_id)
            end = F.date_trunc("minute", "event_time") + F.expr("INTERVAL 1 MINUTE")
            on_time = valid.join(minutes, "batch_minute").where(F.coalesce(end > _watermark(delay_s), F.lit(True)))
            new = minute_series(on_time, high_amount).withColumn("time_minute", F.col("w.start")).drop("w")
            path = f"{out_dir}/series"
            still_open = _left_by_last_batch(batch.sparkSession, path, batch_id, SERIES).where("NOT closed").drop("closed")
            merged = still_open.unionByName(new).groupBy("time_minute").agg(
                *[F.sum(c).alias(c) for c in ("transactions", "total_amount", "high_amount")]
            )
            now = _newest(minutes).select(_watermark(delay_s)).scalar()
            closed = F.coalesce(F.col("time_minute") + F.expr("INTERVAL 1 MINUTE") <= now, F.lit(False))
            rows = merged.withColumn("total_amount", F.col("total_amount").cast("decimal(30,6)")).withColumn("closed", closed)
            _written(rows, path, batch_id)
        finally:
            valid.unpersist()

    return _start(msgs, write, checkpoint, available_now)


def read_minute_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """All closed minutes and, from the newest batch, those still open."""
    rows = spark.read.schema(SERIES + ", batch_id bigint").parquet(f"{out_dir}/series")
    newest = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("closed") | (F.col("batch_id") == newest)).select(
        "time_minute", "transactions", F.col("total_amount").cast("double").alias("total_amount"), "high_amount"
    )


def start_deliveries(
    msgs: DataFrame, out_dir: str, checkpoint: str, delay_s: int = DELAY_S, lookback_s: int = DEFAULT_RULES.lookback_s, available_now: bool = False
) -> StreamingQuery:
    """Write each valid transaction of the topic once, unless it is late.

    Ids are remembered until the watermark has passed their event time by
    ``lookback_s``: a copy that comes later is late itself, and until then a
    row still to come may count the transaction within its lookback.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = _arrivals(batch).persist()
        try:
            minutes = _advance(valid, out_dir, batch_id)
            marked = valid.join(minutes, "batch_minute").withColumn("watermark", _watermark(delay_s)).drop("latest", "latest_before")
            on_time = marked.where(F.coalesce(F.col("event_time") >= F.col("watermark"), F.lit(True)))
            known = _left_by_last_batch(batch.sparkSession, f"{out_dir}/remembered", batch_id, REMEMBERED)
            fresh = first_delivery(on_time).drop("copies").join(known.select("transaction_id"), "transaction_id", "left_anti")
            fresh = _written(fresh, f"{out_dir}/kept", batch_id)
            now = _newest(minutes).select(_watermark(delay_s + lookback_s)).scalar()
            both = known.unionByName(fresh.select(*known.columns))
            _written(both.where(F.coalesce(F.col("event_time") >= now, F.lit(True))), f"{out_dir}/remembered", batch_id)
        finally:
            valid.unpersist()

    return _start(msgs, write, checkpoint, available_now)


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The transactions kept so far, one per id.  Copies that carry another
    event time can be kept by two batches; the lowest offset counts."""
    return first_delivery(spark.read.parquet(f"{out_dir}/kept").drop("batch_id")).drop("copies")


def kept_stream(spark: SparkSession, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The kept transactions as a stream, for jobs that keep further state."""
    path = f"{out_dir}/kept"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_last_places(kept: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep each account's latest transaction in the stream's state store.
    Nothing is written; :func:`account_state` reads the state."""
    place = F.struct("latitude", "longitude", "city")
    latest = F.max_by(place, F.struct("event_time", "transaction_id"))
    w = kept.groupBy("account_id").agg(latest.alias("last")).writeStream.outputMode("update").format("noop")
    w = w.option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def account_state(spark: SparkSession, out_dir: str, checkpoint: str, delay_s: int = DELAY_S, lookback_s: int = DEFAULT_RULES.lookback_s) -> DataFrame:
    """Per account: its latest transaction, read from the state store of
    :func:`start_last_places`, and the ids that a row still to come may need
    for its trailing count, from the state of :func:`start_deliveries`."""
    stored = spark.read.format("statestore").load(checkpoint).select(
        F.col("key.account_id").alias("account_id"),
        F.col("value.extremumOrdering").alias("at"),
        F.col("value.valueWithExtremumOrdering").alias("place"),
    )
    minutes = spark.read.schema(MINUTES + ", batch_id bigint").parquet(f"{out_dir}/minutes")
    latest = minutes.agg(F.max("latest")).scalar()
    remembered = spark.read.schema(REMEMBERED + ", batch_id bigint").parquet(f"{out_dir}/remembered")
    newest = remembered.where(F.col("batch_id") == minutes.agg(F.max("batch_id")).scalar())
    recent = newest.where(F.col("event_time") >= latest - F.make_interval(secs=F.lit(delay_s + lookback_s)))
    # No longer than an account's activity in the delay and the lookback.
    ordered = F.array_sort(F.collect_list(F.struct("event_time", "transaction_id")))
    recent = recent.groupBy("account_id").agg(ordered["transaction_id"].alias("recent"))
    return stored.join(recent, "account_id", "left").select(
        "account_id",
        F.col("at.transaction_id").alias("last_transaction_id"),
        F.col("at.event_time").alias("last_time"),
        F.col("place.latitude").alias("last_lat"),
        F.col("place.longitude").alias("last_lon"),
        F.col("place.city").alias("last_city"),
        F.coalesce("recent", F.array().cast("array<string>")).alias("recent_transaction_ids"),
    )
