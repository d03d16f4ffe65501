"""Encoding transactions as keyed JSON messages for a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.features import with_slice


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds and ``+00:00``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def event_json(tx: DataFrame) -> Column:
    """The nested transaction object as JSON text; ``simulation_metadata``
    only when labels are present."""
    labels = F.when(F.col("has_labels"), F.struct("is_simulated_fraud", "anomaly_type"))
    obj = F.struct(
        "transaction_id",
        "account_id",
        iso_utc(F.col("event_time")).alias("timestamp"),
        "amount",
        "currency",
        "transaction_type",
        F.struct("merchant_id", F.col("merchant_name").alias("name"), "category").alias("merchant"),
        F.struct("latitude", "longitude", "city", "country").alias("location"),
        F.struct("device_id", "ip_address", "channel").alias("device"),
        labels.alias("simulation_metadata"),
    )
    return F.to_json(obj)


def account_seq(tx: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``seq``: each account's rows numbered 1, 2, ... by event time and
    transaction id.  Numbering runs per (account, time slice) and is offset
    by the counts of earlier slices, so a busy account spans many tasks."""
    base = with_slice(tx, cfg)
    rn = F.row_number().over(Window.partitionBy("account_id", "_slice").orderBy("event_us", "transaction_id"))
    counts = base.groupBy("account_id", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "account_id",
        "_slice",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("account_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    out = base.withColumn("_rn", rn).join(before, ["account_id", "_slice"])
    return out.withColumn("seq", (F.col("_rn") + F.col("_before")).cast("bigint")).drop("_rn", "_before", "_slice", "event_us")


def keyed_messages(tx: DataFrame, partitions: int = 12) -> DataFrame:
    """``key`` (account), ``value`` (JSON), ``partition_id`` (a hash of the
    key alone, so an account always maps to one partition), ``seq`` and
    ``transaction_id``."""
    out = account_seq(tx)
    return out.select(
        F.col("account_id").alias("key"),
        event_json(out).alias("value"),
        F.pmod(F.xxhash64("account_id"), F.lit(partitions)).cast("int").alias("partition_id"),
        "seq",
        "transaction_id",
    )


def write_messages(msgs: DataFrame, path: str) -> None:
    """Write messages as JSON lines, one folder per topic partition, each
    file sorted by key and sequence.  Range partitioning spreads a busy
    account over several files, as many as the session has shuffle partitions."""
    (
        msgs.repartitionByRange("partition_id", "key", "seq")
        .sortWithinPartitions("partition_id", "key", "seq")
        .write.mode("overwrite")
        .partitionBy("partition_id")
        .json(path)
    )


def write_kafka(msgs: DataFrame, servers: str, topic: str) -> None:
    """Publish to Kafka with the account as key (needs the Kafka connector)."""
    (
        msgs.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .save()
    )
