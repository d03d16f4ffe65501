"""Data-quality audits of stored history, alerts, the archive and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.features import account_sequence
from riskline.operators.scoring import with_legs, with_rule_score
from riskline.plans.inputs import valid_topic
from riskline.session import run_dir, utc
from riskline.sources import archive as arch
from riskline.sources import tables

VALUE_COLUMNS = (
    "account_id",
    "timestamp",
    "amount",
    "currency",
    "merchant_id",
    "merchant_category",
    "latitude",
    "longitude",
    "city",
    "country",
    "device_id",
    "risk_score",
    "is_fraud",
    "reasons",
)


def history_duplicates(h: DataFrame) -> DataFrame:
    """Transactions stored more than once."""
    agg = h.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
        F.max_by("amount", F.struct("processed_at", "amount")).alias("_latest"),
    ).where(F.col("copies") > 1)
    return agg.select(
        "transaction_id",
        F.col("copies").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_processed",
        "last_processed",
        ((F.col("copies") - 1) * F.col("_latest")).cast("double").alias("double_counted_amount"),
    )


def duplicate_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions stored more than once in history."""
    utc(spark)
    return history_duplicates(tables.history(spark, tables_dir))


def contract_drift(h: DataFrame) -> DataFrame:
    """Stored values outside the event contract's lists."""
    def bad(col: str, cond: F.Column) -> F.Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")))

    def blank(col: str) -> F.Column:
        return (F.col(col) == "") | (F.col(col) == "None")

    checks = F.array_compact(
        F.array(
            bad("merchant_category", ~F.col("merchant_category").isin(*config.CATEGORIES)),
            bad("currency", ~F.col("currency").isin(*config.CURRENCIES)),
            bad("country", F.length("country") != 2),
            bad("city", blank("city")),
            bad("device_id", blank("device_id")),
        )
    )
    ex = h.select("timestamp", F.explode(checks).alias("_c")).select("_c.column_name", "_c.value", "timestamp")
    return ex.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("timestamp").alias("first_seen")
    )


def category_contract_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored categories, currencies, countries, cities and devices that
    break the event contract."""
    utc(spark)
    return contract_drift(tables.history(spark, tables_dir))


def history_alert_issues(h: DataFrame, a: DataFrame) -> DataFrame:
    """Flagged rows without an alert, alerts without a flagged row, repeated
    alerts, and alerts whose copied values match no history row (which
    includes an alert whose id has no history row at all)."""
    key = ["transaction_id", "account_id", "timestamp", "amount", "risk_score", "_r"]
    hv = h.select(*key[:-1], F.to_json("reasons").alias("_r"))
    av = a.select(*key[:-1], F.to_json("reasons").alias("_r"))
    hist = h.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.max(F.col("is_fraud") == 1).alias("_flagged")
    )
    unmatched = av.join(hv.distinct(), key, "left_anti").groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_unmatched"))
    al = a.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("alert_rows"))
    j = hist.join(al, "transaction_id", "full").join(unmatched, "transaction_id", "left")
    hr = F.coalesce(F.col("history_rows"), F.lit(0))
    ar = F.coalesce(F.col("alert_rows"), F.lit(0))
    flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    issue = F.array_compact(
        F.array(
            F.when(flagged & (ar == 0), F.lit("missing_alert")),
            F.when((ar > 0) & ~flagged, F.lit("orphan_alert")),
            F.when(ar > 1, F.lit("duplicate_alert")),
            F.when(F.coalesce(F.col("_unmatched"), F.lit(0)) > 0, F.lit("value_mismatch")),
        )
    )
    out = j.select("transaction_id", hr.cast("bigint").alias("history_rows"), ar.cast("bigint").alias("alert_rows"), issue.alias("issue"))
    return out.where(F.size("issue") > 0)


def history_alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches between flagged history and alerts, by transaction."""
    utc(spark)
    return history_alert_issues(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir))


def rescored_history(h: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Stored rows rescored with the live rules.  Rows equal but for
    ``processed_at`` count once; ids with several versions are left out."""
    versions = h.drop("processed_at").withColumn("_r", F.to_json("reasons")).dropDuplicates(
        [c for c in ("transaction_id",) + VALUE_COLUMNS if c != "reasons"] + ["_r"]
    )
    single = versions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") == 1)
    rows = versions.join(single, "transaction_id", "left_semi").select(
        "transaction_id",
        "account_id",
        "timestamp",
        F.col("amount").cast("double").alias("amount"),
        "latitude",
        "longitude",
        "city",
        "country",
        F.col("risk_score").alias("stored_score"),
        F.col("is_fraud").alias("stored_is_fraud"),
    )
    seq = account_sequence(rows, cfg, time_col="timestamp")
    return with_rule_score(with_legs(seq, time_col="timestamp"), cfg)


def score_drift(h: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    r = rescored_history(h, cfg)
    return r.where(F.col("is_fraud") != F.col("stored_is_fraud")).select(
        "transaction_id",
        "account_id",
        "timestamp",
        "stored_score",
        "stored_is_fraud",
        F.col("risk_score").alias("rescored_score"),
        F.col("is_fraud").alias("rescored_is_fraud"),
        F.col("reasons").alias("rescored_reasons"),
    )


def rule_vs_stored_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose stored flag disagrees with the live rule scale."""
    utc(spark)
    return score_drift(tables.history(spark, tables_dir))


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per archive file, files written twice, and lines filed far
    from their event time."""
    utc(spark)
    return arch.file_audit(arch.checked_lines(tables.archive(spark, tables_dir)))


def archive_replay(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each valid archived transaction once, from the folders in
    [start, end) of folder time (all folders by default).

    One pass writes every line, once, under ``outcome=valid`` or
    ``outcome=quarantine`` (see :func:`riskline.sources.archive.read_quarantine`);
    the transactions are recovered from the written valid side."""
    utc(spark)
    out = out_dir or run_dir(spark, "archive_replay")
    lines = arch.folders_in_range(tables.archive(spark, tables_dir), start, end)
    checked = arch.checked_lines(lines)
    return arch.replay(arch.split_lines(checked, out))


def archive_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date over the common span, ids present in the topic, the
    archive or both, and the repeated copies on each side."""
    utc(spark)
    topic_all = tables.topic(spark, tables_dir)
    archive_all = tables.archive(spark, tables_dir)
    lo = topic_all.agg(F.min("broker_ts")).scalar()
    hi = archive_all.agg(F.max(arch.folder_time())).scalar() + F.expr("INTERVAL 1 HOUR")
    t = valid_topic(spark, tables_dir).select("transaction_id", "event_time")
    a = arch.valid_lines(arch.checked_lines(archive_all)).select("transaction_id", "event_time")

    def side(df: DataFrame, name: str) -> DataFrame:
        df = df.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
        return df.groupBy("transaction_id").agg(
            F.count(F.lit(1)).alias(f"_n_{name}"), F.min("event_time").alias(f"_t_{name}")
        )

    j = side(t, "topic").join(side(a, "archive"), "transaction_id", "full")
    j = j.withColumn("event_date", F.to_date(F.coalesce("_t_topic", "_t_archive")))
    both = F.col("_n_topic").isNotNull() & F.col("_n_archive").isNotNull()
    agg = j.groupBy("event_date").agg(
        F.count_if(both).alias("in_both"),
        F.count_if(F.col("_n_archive").isNull()).alias("only_topic"),
        F.count_if(F.col("_n_topic").isNull()).alias("only_archive"),
        F.sum(F.col("_n_topic") - 1).alias("topic_copies"),
        F.sum(F.col("_n_archive") - 1).alias("archive_copies"),
    )
    return agg.select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("in_both", "only_topic", "only_archive", "topic_copies", "archive_copies")],
    )
