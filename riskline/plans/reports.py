"""More reports over stored history and alerts: per account, per currency,
rolling rates, latency, score bands and cheap distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.measures import exact_sum, money, pct, fraud
from riskline.functions.percentiles import exact_percentiles
from riskline.session import utc
from riskline.sources import tables



def currency_kpis(h: DataFrame) -> DataFrame:
    agg = h.groupBy(F.to_date("timestamp").alias("date"), "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.col("amount")).alias("s"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
    )
    return agg.select(
        "date",
        "currency",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        money(F.col("s")).alias("total_amount"),
        money(F.col("fs")).alias("fraud_amount"),
    )


def kpi_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and fraud exposure per day and currency, unconverted."""
    utc(spark)
    return currency_kpis(tables.history(spark, tables_dir))


def account_summary(h: DataFrame) -> DataFrame:
    agg = h.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.col("amount")).alias("s"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.max("risk_score").alias("max_risk_score"),
        F.min(F.when(fraud(), F.col("timestamp"))).alias("first_fraud_time"),
        F.max(F.when(fraud(), F.col("timestamp"))).alias("last_fraud_time"),
        F.count_distinct(F.to_date("timestamp")).alias("days"),
    )
    return agg.select(
        "account_id",
        F.col("n").cast("bigint").alias("transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        money(F.col("s")).alias("total_amount"),
        money(F.col("fs")).alias("fraud_amount"),
        F.col("max_risk_score").cast("int"),
        "first_fraud_time",
        "last_fraud_time",
        F.col("days").cast("bigint").alias("active_days"),
    )


def account_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account volume, frauds, exposure, peak score and fraud span."""
    utc(spark)
    return account_summary(tables.history(spark, tables_dir))


def repeat_offenders(a: DataFrame, min_days: int = 2) -> DataFrame:
    agg = a.groupBy("account_id").agg(
        F.count_distinct(F.to_date("timestamp")).alias("d"),
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("amount")).alias("s"),
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
        F.count_distinct("country", "city").alias("places"),
    )
    return agg.where(F.col("d") >= min_days).select(
        "account_id",
        F.col("d").cast("bigint").alias("alert_days"),
        F.col("n").cast("bigint").alias("alerts"),
        money(F.col("s")).alias("exposure"),
        "first_alert",
        "last_alert",
        F.col("places").cast("bigint").alias("distinct_cities"),
    )


def repeat_offender_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts alerted on at least two distinct days."""
    utc(spark)
    return repeat_offenders(tables.alerts(spark, tables_dir))


def rolling_rate(h: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day fraud rate and exposure for every date from the
    first to the last, gap days included.  The window runs over one row
    per date."""
    daily = h.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud()).alias("f"), exact_sum(F.when(fraud(), F.col("amount"))).alias("fs")
    )
    span = daily.agg(F.min("date").alias("_a"), F.max("date").alias("_b")).where(F.col("_a").isNotNull())
    dates = span.select(F.explode(F.sequence("_a", "_b")).alias("date"))
    d = dates.join(daily, "date", "left").withColumn("_day", F.datediff("date", F.lit("1970-01-01").cast("date")))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    n7 = F.coalesce(F.sum("n").over(w), F.lit(0))
    f7 = F.coalesce(F.sum("f").over(w), F.lit(0))
    s7 = F.coalesce(F.sum("fs").over(w), F.lit(0).cast("decimal(22,2)"))
    out = d.select("date", n7.alias("n7"), f7.alias("f7"), s7.alias("s7"))
    return out.select(
        "date",
        F.col("n7").cast("bigint").alias("transactions_7d"),
        F.col("f7").cast("bigint").alias("fraud_7d"),
        pct(F.col("f7"), F.col("n7")).alias("fraud_rate_7d_pct"),
        money(F.col("s7")).alias("fraud_amount_7d"),
    )


def rolling_7day_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing fraud rate and exposure per day."""
    utc(spark)
    return rolling_rate(tables.history(spark, tables_dir))


def alert_latency(a: DataFrame) -> DataFrame:
    lat = a.select(
        F.to_date("timestamp").alias("date"),
        ((F.unix_micros("created_at") - F.unix_micros("timestamp")) / 1e6).alias("latency_s"),
    )
    p = exact_percentiles(lat, "date", "latency_s", {"p50_latency_s": 0.5, "p95_latency_s": 0.95})
    agg = lat.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.max("latency_s").alias("max_latency_s"),
        F.count_if(F.col("latency_s") > 60).cast("bigint").alias("over_60s"),
    )
    return agg.join(p, "date").select("date", "alerts", "p50_latency_s", "p95_latency_s", "max_latency_s", "over_60s")


def alert_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from transaction to alert insert, per day."""
    utc(spark)
    return alert_latency(tables.alerts(spark, tables_dir))


def score_bands(h: DataFrame) -> DataFrame:
    band = F.when(F.col("risk_score") >= 100, F.lit(100)).otherwise(F.floor(F.col("risk_score") / 10) * 10)
    agg = h.groupBy(F.to_date("timestamp").alias("date"), band.cast("int").alias("score_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(fraud()).cast("bigint").alias("fraud_rows")
    )
    return agg


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily histogram of stored risk scores in ten-point bands."""
    utc(spark)
    return score_bands(tables.history(spark, tables_dir))


def approx_accounts(h: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct accounts per day (relative
    standard deviation ``rsd``); the sketches merge map-side."""
    agg = h.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("est_accounts"),
        F.approx_count_distinct(F.when(fraud(), F.col("account_id")), rsd).cast("double").alias("est_fraud_accounts"),
    )
    return agg


def approx_distinct_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active accounts per day, cheap at any size."""
    utc(spark)
    return approx_accounts(tables.history(spark, tables_dir))


def first_alerts(h: DataFrame, a: DataFrame) -> DataFrame:
    """Each alerted account's first alert, first activity and prior rows.

    Rows on days before the first alert are counted per (account, day) and
    summed; only the first alert's own day is compared row by row, joined on
    (account, day), so a busy account never meets its alert in one task."""
    first = a.groupBy("account_id").agg(
        F.min_by(F.struct("timestamp", "alert_id"), F.struct("timestamp", "transaction_id", "alert_id")).alias("_f")
    ).select("account_id", F.col("_f.timestamp").alias("first_alert_time"), F.col("_f.alert_id").alias("first_alert_id"))
    first_day = first.select("account_id", "first_alert_time", F.to_date("first_alert_time").alias("_d"))
    hd = h.select("account_id", "timestamp", F.to_date("timestamp").alias("_d"))
    daily = hd.groupBy("account_id", "_d").agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"))
    per_account = daily.join(first_day.select("account_id", F.col("_d").alias("_alert_day")), "account_id", "left")
    seen = per_account.groupBy("account_id").agg(
        F.min("_first").alias("first_seen"),
        F.sum(F.when(F.col("_d") < F.col("_alert_day"), F.col("_n"))).alias("_before"),
    )
    same_day = (
        hd.join(first_day, ["account_id", "_d"])
        .where(F.col("timestamp") < F.col("first_alert_time"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    out = first.join(seen, "account_id", "left").join(same_day, "account_id", "left")
    prior = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_same"), F.lit(0))
    return out.select(
        "account_id",
        "first_alert_id",
        "first_alert_time",
        "first_seen",
        ((F.unix_micros("first_alert_time") - F.unix_micros("first_seen")) / F.lit(86_400_000_000.0)).alias("days_active_before"),
        prior.cast("bigint").alias("prior_transactions"),
    )


def first_alert_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each alerted account, its first alert and how long it was active before."""
    utc(spark)
    return first_alerts(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir))
