"""The live scoring job as a Structured Streaming query.

Each micro-batch is validated, scored on its own and appended to history
and then alerts; invalid messages go to quarantine.  The scoring unit is the
arrival minute of a message (its ``broker_ts``), so with a one-minute
processing-time trigger every micro-batch is scored exactly as the live job
scores it, and a replay of a stored topic in larger triggers gives the same
rows.  Outputs are partitioned by month and batch id and written with
dynamic partition overwrite, so a retried batch replaces its own output, and
the checkpoint makes a restart resume without losing or repeating a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.scoring import with_legs, with_rule_score
from riskline.sources import contract, messages
from riskline.sources.store import stamped, with_month
from riskline.functions.text import uuid_from_md5

LIVE_HISTORY = (
    "msg_offset",
    "batch_minute",
    "transaction_id",
    "account_id",
    "timestamp",
    "amount",
    "latitude",
    "longitude",
    "velocity_count",
    "risk_score",
    "is_fraud",
    "reasons",
)


def score_per_batch(checked: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Score valid messages within their arrival minute only: the previous
    row and the velocity count come from the same account in the same
    minute; repeats are scored again and late messages are kept."""
    v = contract.valid(checked, ("msg_offset", "broker_ts")).withColumn("batch_minute", F.date_trunc("minute", "broker_ts"))
    w = Window.partitionBy("batch_minute", "account_id")
    ordered = w.orderBy("event_time", "transaction_id", "msg_offset")
    prev = F.lag(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("event_time").alias("t"))).over(ordered)
    v = v.withColumn("_p", prev).withColumn("velocity_count", F.count(F.lit(1)).over(w).cast("bigint"))
    v = v.withColumn("prev_lat", F.col("_p.lat")).withColumn("prev_lon", F.col("_p.lon")).withColumn("prev_time", F.col("_p.t"))
    s = with_rule_score(with_legs(v), cfg)
    return s.select(
        "msg_offset",
        "batch_minute",
        "transaction_id",
        "account_id",
        F.date_trunc("millisecond", "event_time").alias("timestamp"),
        F.col("amount").try_cast("decimal(12,2)").alias("amount"),
        "latitude",
        "longitude",
        "velocity_count",
        "risk_score",
        "is_fraud",
        "reasons",
        "currency",
        "merchant_id",
        F.col("category").alias("merchant_category"),
        "city",
        "country",
        "device_id",
    )


def live_alerts(history: DataFrame) -> DataFrame:
    """Alert rows of flagged live rows; ids derive from the transaction."""
    return history.where(F.col("is_fraud") == 1).select(
        "msg_offset",
        "batch_minute",
        uuid_from_md5(F.col("transaction_id")).alias("alert_id"),
        "transaction_id",
        "account_id",
        "timestamp",
        "amount",
        "risk_score",
        "reasons",
        "latitude",
        "longitude",
        "city",
        "country",
    )


HISTORY_SCHEMA = (
    "msg_offset bigint, batch_minute timestamp, transaction_id string, account_id string, timestamp timestamp, "
    "amount decimal(12,2), latitude double, longitude double, velocity_count bigint, risk_score int, is_fraud int, "
    "reasons array<string>, currency string, merchant_id string, merchant_category string, city string, country string, "
    "device_id string, processed_at timestamp, yyyymm int, batch_id int"
)
ALERTS_SCHEMA = (
    "msg_offset bigint, batch_minute timestamp, alert_id string, transaction_id string, account_id string, "
    "timestamp timestamp, amount decimal(12,2), risk_score int, reasons array<string>, latitude double, "
    "longitude double, city string, country string, created_at timestamp, yyyymm int, batch_id int"
)


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read the job's ``history`` or ``alerts`` table; empty when no batch
    wrote a row."""
    schema = HISTORY_SCHEMA if table == "history" else ALERTS_SCHEMA
    import os

    path = f"{out_dir}/{table}"
    if path.startswith("/") and not os.path.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _overwrite_own(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("yyyymm", "batch_id")
        .parquet(path)
    )


def checked_batch(batch: DataFrame) -> DataFrame:
    """A batch's checked messages with only what its outputs need: the fields
    of valid ones and the text of rejected ones."""
    text = F.when(F.size("violations") > 0, F.col("raw_text")).alias("raw_text")
    return contract.check(messages.with_text(batch)).select(
        "msg_offset", "broker_ts", text, "violations", *contract.VALID_COLUMNS, "has_labels"
    )


def batch_writer(out_dir: str, cfg: RuleConfig = DEFAULT_RULES):
    """The ``foreachBatch`` function: history first, then alerts, then
    quarantine; empty batches are skipped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_batch(batch).persist()
        try:
            if checked.isEmpty():  # asked of the kept rows, so the source is read once
                return
            hist = with_month(stamped(score_per_batch(checked, cfg), "processed_at")).withColumn("batch_id", F.lit(batch_id)).persist()
            _overwrite_own(hist, f"{out_dir}/history")
            alerts = with_month(stamped(live_alerts(hist), "created_at")).withColumn("batch_id", F.lit(batch_id))
            _overwrite_own(alerts, f"{out_dir}/alerts")
            q = contract.quarantined(checked, ("msg_offset", "broker_ts")).withColumn("batch_id", F.lit(batch_id))
            q.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_dir}/quarantine")
            hist.unpersist()
        finally:
            checked.unpersist()

    return write


def start_live_scoring(
    source: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    cfg: RuleConfig = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the live job over a topic stream (see
    :mod:`riskline.sources.messages`)."""
    w = source.writeStream.foreachBatch(batch_writer(out_dir, cfg)).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_live_job(spark: SparkSession, topic_path: str, out_dir: str) -> str:
    """Run the live job over a stored topic until it is caught up."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    src = messages.topic_stream(spark, topic_path)
    q = start_live_scoring(src, out_dir, f"{out_dir}/_checkpoint", available_now=True)
    q.awaitTermination()
    return out_dir
