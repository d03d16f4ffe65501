"""Repairing stored history and alerts after repeated and failed inserts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.measures import fraud
from riskline.functions.text import uuid_from_md5
from riskline.session import run_dir, stage, utc
from riskline.sources import tables
from riskline.sources.store import write_alerts, write_history


def repaired_rows(h: DataFrame, a: DataFrame) -> DataFrame:
    """One row per transaction: the history row stored last (of equally late
    ones the greatest, column by column), with its number of ``copies`` and its
    alert.

    A flagged row keeps the id and ``created_at`` of its first stored alert, or
    gets the id that scoring would give it.  ``alert_action`` says whether that
    alert was 'kept', 'corrected' to the row's values or 'created'.
    """
    latest = F.max(F.struct("processed_at", F.struct(*h.columns).alias("row"))).alias("latest")
    kept = h.groupBy("transaction_id").agg(latest, F.count("*").alias("copies")).select("latest.row.*", "copies")
    first = F.min_by(F.struct(*a.columns), F.struct("created_at", "alert_id")).alias("stored")
    both = kept.join(a.groupBy("transaction_id").agg(first), "transaction_id", "left")
    stored = F.col("stored")
    agree = reduce(and_, [F.col(c).eqNullSafe(stored[c]) for c in a.columns if c in h.columns])
    action = F.when(stored.isNull(), "created").when(agree, "kept").otherwise("corrected")
    return both.select(
        *h.columns,
        "copies",
        F.when(fraud(), F.coalesce(stored["alert_id"], uuid_from_md5(F.col("transaction_id")))).alias("alert_id"),
        F.when(fraud(), action).alias("alert_action"),
        F.when(fraud(), F.coalesce(stored["created_at"], F.date_trunc("second", F.current_timestamp()))).alias("created_at"),
    )


def history_alert_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write history with one row per transaction and alerts with one matching
    row per flagged transaction, and return the repaired rows.

    ``removed_history`` and ``removed_alerts`` take every stored row that the
    repaired tables no longer hold as it was.  Repairing the repaired tables
    changes nothing.
    """
    utc(spark)
    out = out_dir or run_dir(spark, "repair")
    h, a = tables.history(spark, tables_dir), tables.alerts(spark, tables_dir)
    rows = stage(repaired_rows(h, a), "repair")
    alerts = rows.where("alert_id IS NOT NULL").select(*a.columns)
    write_history(rows.select(*h.columns), f"{out}/history", mode="overwrite")
    write_alerts(alerts, f"{out}/alerts", mode="overwrite")
    repeated = rows.where("copies > 1").select(*h.columns)
    removed = h.join(repeated.select("transaction_id"), "transaction_id", "left_semi").select(*h.columns).exceptAll(repeated)
    removed.write.mode("overwrite").parquet(f"{out}/removed_history")
    a.exceptAll(alerts).write.mode("overwrite").parquet(f"{out}/removed_alerts")
    return rows.drop("created_at")
