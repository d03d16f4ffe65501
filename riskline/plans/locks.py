"""What locking an account after an alert would have stopped: fraud prevented,
and honest payments refused."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.measures import exact_sum, fraud, money
from riskline.session import stage, utc
from riskline.sources import tables

LOCK_H = 24


def alert_moments(a: DataFrame, lock_h: int = LOCK_H) -> DataFrame:
    """The times that decide when an account is locked: ``created_us`` and
    ``paid_us``, the alerted payment's own time.

    Only the alert created first counts for a transaction.  Of alerts created at
    one moment, and less than a lock's length after their payments, the one with
    the latest payment decides for all: a lock that it lies in holds the others
    too.  A busy account is therefore left with one row per moment, whatever its
    number of alerts, and one per payment that was alerted later than that.
    """
    times = F.struct("account_id", F.unix_micros("created_at").alias("created_us"), F.unix_micros("timestamp").alias("paid_us"))
    first = a.groupBy("transaction_id").agg(F.min_by(times, F.struct("created_at", "alert_id")).alias("t")).select("t.*")
    late = F.when(F.col("paid_us") <= F.col("created_us") - lock_h * 3_600_000_000, F.col("paid_us"))
    return first.groupBy("account_id", "created_us", late.alias("late")).agg(F.max("paid_us").alias("paid_us")).drop("late")


def _first_locks(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Walk through accounts' alerts in order of creation and return the locks.
    Memory holds one batch and the current account's locks."""

    def locks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        account, starts = None, []
        for batch in batches:
            for name, rows in batch.groupby("account_id", sort=False):
                if name != account:
                    account, starts = name, []
                created, paid = rows["created_us"].to_numpy(), rows["paid_us"].to_numpy()
                known, i = len(starts), 0
                while True:
                    if starts:
                        i = max(i, int(created.searchsorted(starts[-1] + width)))
                    if i == len(created):
                        break
                    before = bisect_right(starts, paid[i])
                    if before and paid[i] < starts[before - 1] + width:
                        i += 1
                    else:
                        starts.append(int(created[i]))
                if len(starts) > known:
                    yield pd.DataFrame({"account_id": name, "start_us": starts[known:]})

    return locks


def account_locks(a: DataFrame, lock_h: int = LOCK_H) -> DataFrame:
    """One row per lock: ``account_id``, ``lock_start`` and ``lock_end``.

    An alert locks its account for ``lock_h`` hours from its creation, unless the
    account is locked then or the payment itself lies in an earlier lock, where
    it would have been refused.
    """
    moments = alert_moments(a, lock_h).repartition("account_id").sortWithinPartitions("account_id", "created_us")
    starts = moments.mapInPandas(_first_locks(lock_h * 3_600_000_000), "account_id string, start_us bigint")
    end = F.col("start_us") + lock_h * 3_600_000_000
    return starts.select("account_id", F.timestamp_micros("start_us").alias("lock_start"), F.timestamp_micros(end).alias("lock_end"))


def lock_impact(h: DataFrame, locks: DataFrame) -> DataFrame:
    """Count the payments that each lock refuses, repeated rows once.

    Locks meet history by account and day, so a busy account is spread over its
    days.
    """
    days = locks.withColumn("day", F.explode(F.sequence(F.to_date("lock_start"), F.to_date("lock_end"))))
    paid = h.select("account_id", "timestamp", "transaction_id", "amount", fraud().alias("fraud"), F.to_date("timestamp").alias("day"))
    held = paid.join(days, ["account_id", "day"]).where("timestamp >= lock_start AND timestamp < lock_end")
    refused = held.groupBy("account_id", "lock_start", "transaction_id").agg(F.max("fraud").alias("fraud"), F.max("amount").alias("amount"))
    bad = F.col("fraud")
    totals = refused.groupBy("account_id", "lock_start").agg(
        F.count_if(bad).alias("fraud_stopped"), exact_sum(F.when(bad, F.col("amount"))).alias("fraud_amount"),
        F.count_if(~bad).alias("honest_refused"), exact_sum(F.when(~bad, F.col("amount"))).alias("honest_amount"),
    )
    none = F.lit(0)
    return locks.join(totals, ["account_id", "lock_start"], "left").select(
        "account_id", "lock_start", "lock_end",
        F.coalesce("fraud_stopped", none).alias("fraud_stopped"), money(F.coalesce("fraud_amount", none)).alias("fraud_amount"),
        F.coalesce("honest_refused", none).alias("honest_refused"), money(F.coalesce("honest_amount", none)).alias("honest_amount"),
    )


def account_lock_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud stopped and honest payments refused by every lock, had each alert
    locked its account for a day."""
    utc(spark)
    locks = stage(account_locks(tables.alerts(spark, tables_dir)), "locks")
    return lock_impact(tables.history(spark, tables_dir), locks)
