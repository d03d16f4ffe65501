"""Whether the topic keeps the order that live scoring relies on: each account's
messages keyed by account, in one partition and in order of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.operators.dedup import first_delivery
from riskline.plans.inputs import valid_topic
from riskline.session import stage

SLICE = 1_000_000


def overtaken(sent: DataFrame, slice_offsets: int = SLICE) -> DataFrame:
    """Add ``lead_us``, by how much an earlier message of the account is ahead in
    event time, and ``lead_within_us``, the same for its own partition; both are
    null or not positive where none is ahead.

    Windows span ``slice_offsets`` offsets of one account, so that a busy account
    is spread over many tasks.  What earlier slices hold comes from one row per
    account, slice and partition.
    """
    sliced = sent.withColumn("slice", F.floor(F.col("msg_offset") / slice_offsets))
    keys = ["account_id", "slice", "topic_partition"]
    latest = sliced.groupBy(*keys).agg(F.max("event_time").alias("latest"))
    # Messages of the slice itself are compared one by one below.
    earlier = lambda *by: F.max("latest").over(Window.partitionBy(*by).orderBy("slice").rangeBetween(Window.unboundedPreceding, -1))
    carried = latest.select(*keys, earlier("account_id").alias("before"), earlier("account_id", "topic_partition").alias("before_within"))
    here = lambda *by: F.max("event_time").over(Window.partitionBy(*by).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1))
    joined = sliced.select("*", here("account_id", "slice").alias("here"), here(*keys).alias("here_within")).join(carried, keys)
    lead = lambda *c: F.unix_micros(F.greatest(*c)) - F.unix_micros("event_time")
    return joined.select(*sent.columns, lead("here", "before").alias("lead_us"), lead("here_within", "before_within").alias("lead_within_us"))


def order_faults(sent: DataFrame, slice_offsets: int = SLICE) -> DataFrame:
    """One row per account with its wrong keys, partitions and overtaken
    transactions."""
    late, within = F.coalesce(F.col("lead_us") > 0, F.lit(False)), F.coalesce(F.col("lead_within_us") > 0, F.lit(False))
    return overtaken(sent, slice_offsets).groupBy("account_id").agg(
        F.count("*").alias("transactions"),
        F.count_if(~F.col("msg_key").eqNullSafe(F.col("account_id").cast("binary"))).alias("wrong_keys"),
        F.count_distinct("topic_partition").alias("partitions"),
        F.count_if(within).alias("overtaken_within"),
        F.count_if(late & ~within).alias("overtaken_across"),
        (F.max(F.when(late, F.col("lead_us")).otherwise(0)) / 1e6).alias("max_overtaken_s"),
    )


def account_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults in key, partition and order of every account's transactions, each
    taken at its first delivery."""
    sent = first_delivery(valid_topic(spark, tables_dir, ("msg_offset", "msg_key", "topic_partition")))
    columns = ["transaction_id", "account_id", "event_time", "msg_offset", "msg_key", "topic_partition"]
    return order_faults(stage(sent.select(*columns), "sent"))
