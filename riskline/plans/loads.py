"""Loads: backfilling from the archive, idempotent merges into history, the
device-ring job and bulk inserts into an external SQL table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.features import account_sequence
from riskline.operators.graph import ring_members
from riskline.operators.scoring import HISTORY_COLUMNS, alert_rows, history_rows, with_legs, with_rule_score
from riskline.plans.gold import load_check
from riskline.plans.inputs import transactions
from riskline.plans.transactions import scored_history, warehouse_rows
from riskline.session import run_dir, stage, utc
from riskline.sources import archive as arch
from riskline.sources import tables
from riskline.sources.store import read_history, stamped, write_alerts, write_history


def score_transactions(tx: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """History rows for valid transactions, scored with the live rules."""
    return history_rows(with_rule_score(with_legs(account_sequence(tx, cfg)), cfg))


def backfill_reload(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay archive lines, rescore, overwrite history and alerts under
    ``out_dir`` and reconcile.  Returns (history, alerts, reconciliation),
    read back from the written tables; rerunning writes the same tables."""
    tx = arch.replay_transactions(arch.checked_lines(lines))
    hist = score_transactions(tx)
    h = write_history(hist, f"{out_dir}/history", mode="overwrite")
    a = write_alerts(alert_rows(h), f"{out_dir}/alerts", mode="overwrite")
    return h, a, load_check(h, a)


def archive_backfill_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild history and alerts from the whole archive."""
    utc(spark)
    out = out_dir or run_dir(spark, "backfill")
    h, _, check = backfill_reload(spark, tables.archive(spark, tables_dir), out)
    check.write.mode("overwrite").parquet(f"{out}/reconciliation")
    return h.select(*HISTORY_COLUMNS)


def merge_history(spark: SparkSession, table: str, scored: DataFrame) -> DataFrame:
    """Upsert scored rows into the history table at ``table`` by id.

    The table carries a ``source`` column ('stored' or 'scored').  Stored
    rows whose id is scored again are replaced by the one scored row;
    other stored rows stay as they are, repeats included.  Only the monthly
    partitions holding a scored or replaced row are rewritten (dynamic
    partition overwrite); the new content is checkpointed first because it
    is read from the partitions it replaces.  A month whose last row moved to
    another month is overwritten with an empty part.  Merging the same rows
    again leaves the table unchanged, apart from ``processed_at``.
    """
    scored = stage(scored, "merge")
    stored = read_history(spark, table)
    ids = scored.select("transaction_id").distinct()
    replaced_months = stored.join(ids, "transaction_id", "left_semi").select("yyyymm")
    new_months = scored.select((F.year("timestamp") * 100 + F.month("timestamp")).alias("yyyymm"))
    months = replaced_months.unionByName(new_months).distinct()
    keep = stored.join(months, "yyyymm", "left_semi").join(ids, "transaction_id", "left_anti")
    fresh = stamped(scored, "processed_at").withColumn("source", F.lit("scored"))
    fresh = fresh.withColumn("yyyymm", (F.year("timestamp") * 100 + F.month("timestamp")).cast("int"))
    part = stage(keep.unionByName(fresh.select(*keep.columns)), "merge")
    emptied = months.join(part.select("yyyymm").distinct(), "yyyymm", "left_anti").collect()  # a few months
    write_history(part, table, mode="overwrite", only_written_months=True)
    for row in emptied:
        part.limit(0).drop("yyyymm").write.mode("overwrite").parquet(f"{table}/yyyymm={row.yyyymm}")
    return read_history(spark, table)


def history_idempotent_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy stored history to a monthly-partitioned table and upsert the
    topic's freshly scored transactions into it."""
    utc(spark)
    out = out_dir or run_dir(spark, "history_merge")
    table = f"{out}/history"
    stored = tables.history(spark, tables_dir).withColumn("source", F.lit("stored"))
    write_history(stored, table, mode="overwrite")
    merged = merge_history(spark, table, scored_history(spark, tables_dir))
    return merged.select("transaction_id", "account_id", "timestamp", "amount", "risk_score", "is_fraud", "reasons", "source")


def shared_device_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into rings connected through shared devices."""
    utc(spark)
    return ring_members(stage(transactions(spark, tables_dir).select("account_id", "device_id"), "device_use"))


def load_to_warehouse(rows: DataFrame, url: str, table: str, batch_size: int = 15000, properties: dict | None = None) -> None:
    """Append rows to an external SQL table over JDBC, ``batch_size`` rows
    per insert batch.  Arrays must already be text (see
    :func:`riskline.plans.transactions.warehouse_rows`)."""
    w = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("append").save()


def warehouse_load(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "transactions_history") -> DataFrame:
    """The scored rows for the external table, loaded when a JDBC ``url`` is
    given; returns the rows in table order."""
    rows = warehouse_rows(spark, tables_dir)
    if url:
        load_to_warehouse(rows, url, table)
    return rows
