"""Jobs over everything that was ever received: the raw archive and the topic
together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.behaviour import BEHAVIOUR_COLUMNS, behaviour_features
from riskline.operators.scoring import SCORING_COLUMNS, alert_rows
from riskline.plans.gold import daily_kpis, load_check, register_gold_views
from riskline.plans.inputs import checked_topic
from riskline.plans.loads import score_transactions
from riskline.session import run_dir, stage, utc
from riskline.sources import archive, contract, tables
from riskline.sources.store import with_month, write_alerts, write_history

SOURCE = ("from_archive", "folder_time", "archive_file", "position")
PAYLOAD = (*contract.VALID_COLUMNS, "has_labels")


def _with_source(checked: DataFrame, from_archive: bool) -> DataFrame:
    """Checked rows of either source with one set of columns, so that both
    can be judged and merged together."""
    place = (
        (archive.folder_time(), F.col("archive_file"), F.col("line_no"))
        if from_archive
        else (F.lit(None).cast("timestamp"), F.lit(None).cast("string"), F.col("msg_offset"))
    )
    columns = [c.alias(name) for c, name in zip((F.lit(from_archive), *place), SOURCE)]
    return checked.select(*columns[:3], columns[3].cast("bigint").alias("position"), "raw_text", "violations", *PAYLOAD)


def received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive line and topic message, checked once and written out."""
    utc(spark)
    lines = archive.checked_lines(tables.archive(spark, tables_dir))
    both = _with_source(lines, True).unionByName(_with_source(checked_topic(spark, tables_dir), False))
    # Only rejected rows need their text again.
    text = F.when(F.size("violations") > 0, F.col("raw_text"))
    return stage(both.withColumn("raw_text", text), "received")


def unique_transactions(checked: DataFrame, columns: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """One row per valid id: the topic's first delivery, else the archive's
    earliest line.  Only ``columns`` are shuffled and kept."""
    valid = checked.where(F.size("violations") == 0)
    payload = [c for c in columns if c != "transaction_id"]
    first = F.min_by(F.struct(*payload), F.struct(*SOURCE)).alias("first")
    return valid.groupBy("transaction_id").agg(first).select("transaction_id", "first.*")


def fraud_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Behaviour features of every archived and live transaction, as known at
    its own time, with the fraud label.  Written by month for training and
    scoring jobs, and returned from there."""
    tx = stage(unique_transactions(received(spark, tables_dir), BEHAVIOUR_COLUMNS), "transactions")
    features = behaviour_features(tx)
    out = f"{out_dir or run_dir(spark, 'features')}/features"
    with_month(features, "event_time").write.mode("overwrite").partitionBy("yyyymm").parquet(out)
    return spark.read.parquet(out).select(*features.columns)


def full_history_rebuild(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score archive and topic as one sequence, replace history and alerts
    with the result, quarantine what breaks the contract, register the gold
    views and reconcile.  Returns the daily KPIs over the new history.

    Everything is read and checked before either table is replaced, and both
    are written from the same scored rows, so running the job again leaves the
    same rows.
    """
    out = out_dir or run_dir(spark, "rebuild")
    checked = received(spark, tables_dir)
    rejected = checked.where(F.size("violations") > 0).select(*SOURCE, "raw_text", "violations")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    tx = stage(unique_transactions(checked, SCORING_COLUMNS), "transactions")
    scored = stage(score_transactions(tx), "scored")
    history = write_history(scored, f"{out}/history", mode="overwrite")
    # Range partitioning reads its input twice, so the few flagged rows are set apart first.
    flagged = stage(alert_rows(scored), "flagged")
    alerts = write_alerts(flagged, f"{out}/alerts", mode="overwrite")
    register_gold_views(spark, history, alerts)
    load_check(history, alerts).write.mode("overwrite").parquet(f"{out}/reconciliation")
    return daily_kpis(history)
