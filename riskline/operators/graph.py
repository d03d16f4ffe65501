"""Connected groups of accounts linked through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_rings(tx: DataFrame) -> DataFrame:
    """Label every account with the smallest account id reachable through
    shared devices.

    Minimum labels are propagated over the distinct (account, device) edges
    until no label changes: each round is two grouped minimums and two
    joins, so a device shared by many accounts is merged map-side.  Every
    account then takes over the label of the account that its own label
    names, which doubles the reach of each round: a chain of links needs
    about the logarithm of its length in rounds.  Lineage is cut with
    reliable checkpoints in the session's checkpoint folder.
    """
    edges = tx.select("account_id", "device_id").where(F.col("device_id").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = edges.select("account_id").distinct().withColumn("label", F.col("account_id"))
    while True:
        dev = edges.join(labels, "account_id").groupBy("device_id").agg(F.min("label").alias("label"))
        new = edges.join(dev, "device_id").groupBy("account_id").agg(F.min("label").alias("label"))
        new = new.checkpoint()
        named = new.select(F.col("account_id").alias("label"), F.col("label").alias("_next"))
        new = new.join(named, "label").select("account_id", F.col("_next").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "account_id").where(
            F.col("label") != F.col("_old")
        )
        if changed.isEmpty():
            labels = new
            break
        labels = new
    return labels


def ring_members(tx: DataFrame) -> DataFrame:
    """One row per account in a ring of two or more accounts: ring id,
    accounts and shared devices of the ring, and the account's own rows."""
    labels = device_rings(tx)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_accounts")).where(F.col("ring_accounts") >= 2)
    edges = tx.select("account_id", "device_id").where(F.col("device_id").isNotNull()).distinct()
    shared = edges.groupBy("device_id").agg(F.count(F.lit(1)).alias("_users"), F.min("account_id").alias("_any")).where(
        F.col("_users") >= 2
    )
    shared = shared.join(labels.withColumnRenamed("account_id", "_any"), "_any").groupBy("label").agg(
        F.count(F.lit(1)).alias("ring_devices")
    )
    own = tx.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"))
    out = labels.join(sizes, "label").join(shared, "label", "left").join(own, "account_id")
    return out.select(
        "account_id",
        F.col("label").alias("ring_id"),
        F.col("ring_accounts").cast("bigint"),
        F.coalesce(F.col("ring_devices"), F.lit(0)).cast("bigint").alias("ring_devices"),
        F.col("transactions").cast("bigint"),
    )
