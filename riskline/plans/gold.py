"""The gold views over stored history and alerts.

Each view is a ``DataFrame -> DataFrame`` function of the stored tables
(``*_view`` helpers below take DataFrames) and a job of the same name that
reads a tables folder.  Fraud means ``is_fraud = 1``; repeated inserts are
counted as stored.  Sums of money are exact, ratios and means round half to
even, and stored amounts are summed unconverted across currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.measures import exact_sum, mean_even, money, pct, round_even, fraud
from riskline.session import utc
from riskline.sources import tables



def _fraud_amount() -> F.Column:
    return F.sum(F.when(fraud(), F.col("amount")))


def summary_kpis(h: DataFrame) -> DataFrame:
    """One row of headline KPIs, also for empty input."""
    agg = h.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        F.count_if(F.col("is_fraud") == 0).alias("legit"),
        F.sum("amount").alias("s"),
        _fraud_amount().alias("fs"),
        F.sum("risk_score").alias("rs"),
        F.count_distinct("account_id").alias("ua"),
        F.count_distinct(F.when(fraud(), F.col("account_id"))).alias("ca"),
        F.max("timestamp").alias("last"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return agg.select(
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("total_fraud_transactions"),
        F.col("legit").cast("bigint").alias("total_legit_transactions"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.coalesce(F.col("s"), zero)).alias("total_volume_amount"),
        money(F.coalesce(F.col("fs"), zero)).alias("total_fraud_amount"),
        mean_even(F.col("s"), F.col("n"), 2).alias("avg_ticket_amount"),
        mean_even(F.col("fs"), F.col("f"), 2).alias("avg_fraud_ticket_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
        F.col("ua").cast("bigint").alias("total_unique_accounts"),
        F.col("ca").cast("bigint").alias("total_compromised_accounts"),
        F.col("last").alias("last_processed_transaction_time"),
    )


def daily_kpis(h: DataFrame) -> DataFrame:
    """KPIs per UTC date of the event timestamp."""
    agg = h.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        F.count_if(F.col("is_fraud") == 0).alias("legit"),
        exact_sum(F.col("amount")).alias("s"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.sum("risk_score").alias("rs"),
        F.count_distinct(F.when(fraud(), F.col("account_id"))).alias("ca"),
    )
    return agg.select(
        "date",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("total_fraud_transactions"),
        F.col("legit").cast("bigint").alias("total_legit_transactions"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.col("s")).alias("total_volume_amount"),
        money(F.col("fs")).alias("total_fraud_amount"),
        mean_even(F.col("s"), F.col("n"), 2).alias("avg_ticket_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
        F.col("ca").cast("bigint").alias("total_compromised_accounts"),
    )


def alert_details(a: DataFrame) -> DataFrame:
    """Alerts with second, date and hour, joined reasons and rule count."""
    reasons = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
    return a.select(
        "alert_id",
        "transaction_id",
        "account_id",
        "timestamp",
        F.date_trunc("second", "timestamp").alias("alert_datetime"),
        F.to_date("timestamp").alias("alert_date"),
        F.hour("timestamp").cast("int").alias("alert_hour"),
        F.col("amount").cast("double").alias("amount"),
        "risk_score",
        F.array_join(reasons, " | ").alias("fraud_reasons"),
        F.size(reasons).cast("int").alias("rules_triggered_count"),
        "latitude",
        "longitude",
        "city",
        "country",
        "created_at",
    )


def _mean_coord(c: str) -> F.Column:
    total = F.sum(F.col(c).cast("decimal(18,10)"))
    return round_even(F.try_divide(total, F.count(F.col(c)).cast("decimal(18,0)")), 4)


def place_risk(h: DataFrame) -> DataFrame:
    """Fraud volume and rate per day and place with mean coordinates."""
    agg = h.groupBy(F.to_date("timestamp").alias("date"), "country", "city").agg(
        _mean_coord("latitude").alias("latitude"),
        _mean_coord("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.col("amount")).alias("s"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.sum("risk_score").alias("rs"),
    )
    return agg.select(
        "date",
        "country",
        "city",
        "latitude",
        "longitude",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.col("s")).alias("total_amount"),
        money(F.col("fs")).alias("fraud_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
    )


def category_risk(h: DataFrame) -> DataFrame:
    """Fraud volume, rate and exposure per day and merchant category."""
    agg = h.groupBy(F.to_date("timestamp").alias("date"), "merchant_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.col("amount")).alias("s"),
        F.sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.sum("risk_score").alias("rs"),
    )
    return agg.select(
        "date",
        "merchant_category",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.col("s")).alias("total_amount"),
        money(F.coalesce(F.col("fs"), F.lit(0).cast("decimal(22,2)"))).alias("fraud_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
        mean_even(F.col("fs"), F.col("f"), 2).alias("avg_fraud_amount"),
    )


def minute_series(h: DataFrame) -> DataFrame:
    """Per-minute transaction and fraud series (empty minutes absent)."""
    agg = h.groupBy(F.date_trunc("minute", "timestamp").alias("time_minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.col("amount")).alias("s"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.sum("risk_score").alias("rs"),
    )
    return agg.select(
        "time_minute",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        money(F.col("s")).alias("total_amount"),
        money(F.col("fs")).alias("fraud_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
    )


def reason_exposure(h: DataFrame) -> DataFrame:
    """Per day and reason: occurrences on fraud rows and the amount exposed.
    Each reason of a row counts separately with the row's whole amount."""
    fr = h.where(fraud() & (F.size("reasons") > 0))
    ex = fr.select(F.to_date("timestamp").alias("date"), F.explode("reasons").alias("fraud_rule"), "amount", "risk_score")
    agg = ex.groupBy("date", "fraud_rule").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("s"), F.sum("risk_score").alias("rs")
    )
    return agg.select(
        "date",
        "fraud_rule",
        F.col("n").cast("bigint").alias("triggered_occurrences"),
        money(F.col("s")).alias("exposed_amount"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
    )


def load_check(h: DataFrame, a: DataFrame) -> DataFrame:
    """One-row check after a load, in one pass over both tables."""
    rows = h.select(F.lit(True).alias("_h"), "is_fraud", "timestamp").unionByName(
        a.select(F.lit(False).alias("_h"), F.lit(None).cast("int").alias("is_fraud"), F.lit(None).cast("timestamp").alias("timestamp"))
    )
    agg = rows.agg(
        F.count_if(F.col("_h")).alias("hr"),
        F.count_if(F.col("_h") & fraud()).alias("fr"),
        F.count_if(~F.col("_h")).alias("ar"),
        F.min(F.when(F.col("_h"), F.col("timestamp"))).alias("first"),
        F.max(F.when(F.col("_h"), F.col("timestamp"))).alias("last"),
    )
    return agg.select(
        F.col("hr").cast("bigint").alias("history_rows"),
        F.col("fr").cast("bigint").alias("fraud_rows"),
        pct(F.col("fr"), F.col("hr")).alias("fraud_pct"),
        F.col("ar").cast("bigint").alias("alert_rows"),
        F.col("first").alias("first_timestamp"),
        F.col("last").alias("last_timestamp"),
    )


# Jobs over a tables folder.


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline fraud KPIs over all stored history in one row."""
    utc(spark)
    return summary_kpis(tables.history(spark, tables_dir))


def kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, fraud count, rate, exposure and compromised accounts."""
    utc(spark)
    return daily_kpis(tables.history(spark, tables_dir))


def alert_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert listing for analysts."""
    utc(spark)
    return alert_details(tables.alerts(spark, tables_dir))


def geo_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud per day and place for the map view."""
    utc(spark)
    return place_risk(tables.history(spark, tables_dir))


def merchant_category_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud per day and merchant category."""
    utc(spark)
    return category_risk(tables.history(spark, tables_dir))


def timeseries_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute series for the live chart."""
    utc(spark)
    return minute_series(tables.history(spark, tables_dir))


def fraud_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and reason, occurrences on fraud rows and exposure."""
    utc(spark)
    return reason_exposure(tables.history(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows, fraud share, alert count and time span in one row."""
    utc(spark)
    return load_check(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir))


GOLD_VIEWS = {
    "kpi_summary": lambda h, a: summary_kpis(h),
    "kpi_daily": lambda h, a: daily_kpis(h),
    "alert_detail_view": lambda h, a: alert_details(a),
    "geo_risk": lambda h, a: place_risk(h),
    "merchant_category_risk": lambda h, a: category_risk(h),
    "timeseries_minute": lambda h, a: minute_series(h),
    "fraud_by_reason": lambda h, a: reason_exposure(h),
}


def register_gold_views(spark: SparkSession, h: DataFrame, a: DataFrame) -> dict[str, DataFrame]:
    """Register the tables and the seven views as temporary views, replacing
    older definitions, so SQL users can query them by name."""
    h.createOrReplaceTempView("transactions_history")
    a.createOrReplaceTempView("fraud_alerts")
    views = {}
    for name, build in GOLD_VIEWS.items():
        v = build(h, a)
        v.createOrReplaceTempView(name)
        views[name] = v
    return views


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays joined with ' | ' so every column fits a CSV cell."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name), " | ").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one CSV folder with a header line."""
    csv_ready(df).write.mode("overwrite").option("header", True).csv(path)


def gold_refresh_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the seven gold views and export each to CSV for the BI tool;
    returns each view's row count, counted from its export."""
    from riskline.session import run_dir

    utc(spark)
    out = out_dir or run_dir(spark, "gold_export")
    views = register_gold_views(spark, tables.history(spark, tables_dir), tables.alerts(spark, tables_dir))
    counts = None
    for name, v in views.items():
        path = f"{out}/{name}"
        export_csv(spark.table(name), path)
        c = spark.read.option("header", True).option("multiLine", True).csv(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        c = c.select(F.lit(name).alias("view_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
