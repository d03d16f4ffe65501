"""The daily KPIs as they were reported: one version for each day on which late
inserts changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.measures import exact_sum, fraud, money, pct
from riskline.session import run_dir, utc
from riskline.sources import tables


def kpi_versions(h: DataFrame) -> DataFrame:
    """One row per ``date`` of payment and ``report_date`` of insert that occur
    together: the date's figures at the end of that report date, and what the
    report date itself added.

    Rows are merged per pair of dates before anything runs over time.  An account
    counts as compromised from the report date of its first stored fraud on.
    """
    dated = h.select("account_id", "amount", fraud().alias("f"), F.to_date("timestamp").alias("date"), F.to_date("processed_at").alias("report_date"))
    added = dated.groupBy("date", "report_date").agg(
        F.count("*").alias("new_transactions"), F.count_if("f").alias("new_fraud"), exact_sum(F.when(F.col("f"), F.col("amount"))).alias("new_amount")
    )
    known = dated.where("f").groupBy("date", "account_id").agg(F.min("report_date").alias("report_date"))
    accounts = known.groupBy("date", "report_date").agg(F.count("*").alias("new_accounts"))
    so_far = Window.partitionBy("date").orderBy("report_date")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    totals = added.join(accounts, ["date", "report_date"], "left").select(
        "*", total("new_transactions").alias("n"), total("new_fraud").alias("frauds"), total("new_amount").alias("lost"), total("new_accounts").alias("accounts")
    )
    return totals.select(
        "date",
        "report_date",
        F.col("n").alias("total_transactions"),
        F.col("frauds").alias("total_fraud_transactions"),
        pct(F.col("frauds"), F.col("n")).alias("fraud_rate_pct"),
        money(F.col("lost")).alias("total_fraud_amount"),
        F.col("accounts").alias("total_compromised_accounts"),
        "new_transactions",
        money(F.col("new_amount")).alias("new_fraud_amount"),
    )


def extend_versions(versions: DataFrame, table: str) -> DataFrame:
    """Add to ``table`` the report dates that it lacks and return all versions,
    ``is_current`` marking the latest of each date.

    Stored figures stay as they were reported, also where history has been
    repaired since.  Only the last stored report date is written again: its day
    may not have been over.
    """
    spark = versions.sparkSession
    versions.limit(0).write.mode("append").partitionBy("report_date").parquet(table)  # creates the table for the first load
    stored = spark.read.schema(versions.schema).parquet(table).select(*versions.columns)
    last = stored.agg(F.max("report_date")).first()[0]
    new = versions.where(F.col("report_date") >= last) if last else versions
    new.repartition("report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(table)
    written = spark.read.schema(versions.schema).parquet(table).select(*versions.columns)
    latest = F.max("report_date").over(Window.partitionBy("date"))
    return written.withColumn("is_current", F.col("report_date") == latest)


def kpi_as_reported(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of the daily KPIs, so that figures shown on a past day can be
    reproduced.  Give the same ``out_dir`` at each load to extend its table."""
    utc(spark)
    return extend_versions(kpi_versions(tables.history(spark, tables_dir)), f"{out_dir or run_dir(spark, 'reported')}/kpi_versions")
