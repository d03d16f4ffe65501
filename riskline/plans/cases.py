"""Investigation jobs over stored history and alerts: cases of alerts with the
activity around them, and the merchants where cards were likely stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.text import families
from riskline.session import run_dir, utc
from riskline.sources import tables

GAP_H = 24
LOOKBACK_DAYS = 30


def _hours(n: int) -> Column:
    return F.make_interval(hours=F.lit(n))


def case_spans(a: DataFrame, gap_h: int = GAP_H) -> DataFrame:
    """The account's cases: ``case_start`` and ``case_end``, its alerts being
    at most ``gap_h`` hours apart (24 or more).

    Alerts of one day belong together whatever their number, so the gaps are
    looked for between the first and last alert of each day: one row per
    account and day, however busy the account.
    """
    if gap_h < 24:
        raise ValueError("alerts of one day are taken together, so gap_h must be at least 24")
    days = a.groupBy("account_id", F.to_date("timestamp").alias("day")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    ordered = Window.partitionBy("account_id").orderBy("day")
    before = F.lag("last").over(ordered)
    starts = days.withColumn("start", F.when(before.isNull() | (F.col("first") > before + _hours(gap_h)), F.col("first")))
    cases = starts.withColumn("case_start", F.max("start").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return cases.groupBy("account_id", "case_start").agg(F.max("last").alias("case_end"))


def _within(rows: DataFrame, cases: DataFrame, margin_h: int) -> DataFrame:
    """Rows of a case's account from ``margin_h`` hours before its start to as
    many after its end, joined by account and day so that a busy account is
    spread over its days."""
    since, until = F.col("case_start") - _hours(margin_h), F.col("case_end") + _hours(margin_h)
    days = cases.select("account_id", "case_start", since.alias("since"), until.alias("until"),
                        F.explode(F.sequence(F.to_date(since), F.to_date(until))).alias("day"))
    joined = rows.withColumn("day", F.to_date("timestamp")).join(days, ["account_id", "day"])
    return joined.where(F.col("timestamp").between(F.col("since"), F.col("until")))


def case_listing(h: DataFrame, a: DataFrame, gap_h: int = GAP_H) -> DataFrame:
    """One row per case and transaction: its alerts, and the account's
    transactions around them that never had one (``is_alert`` false).  Repeated
    rows count once; of differing amounts the largest counts."""
    cases = case_spans(a, gap_h)
    alerts = _within(a.select("account_id", "timestamp", "transaction_id", "amount", families(F.col("reasons")).alias("f")), cases, 0)
    calm = h.select("account_id", "timestamp", "transaction_id", "amount").join(a.select("transaction_id"), "transaction_id", "left_anti")
    review = _within(calm, cases, gap_h).withColumn("f", F.array().cast("array<string>"))
    both = alerts.withColumn("is_alert", F.lit(True)).unionByName(review.withColumn("is_alert", F.lit(False)))
    return both.groupBy("account_id", "case_start", "is_alert", "transaction_id").agg(
        F.max("amount").alias("amount"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.array_distinct(F.flatten(F.collect_set("f"))).alias("rule_families"),
    )


def case_summary(listing: DataFrame) -> DataFrame:
    """One row per case of a :func:`case_listing`."""
    alert = F.col("is_alert")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("double")
    # The families' number is set by the rules, not by the alerts.
    found = F.array_compact(F.array_distinct(F.flatten(F.collect_set("rule_families"))))
    return listing.groupBy("account_id", "case_start").agg(
        F.max(F.when(alert, F.col("last_time"))).alias("case_end"),
        F.count_if(alert).alias("alerts"),
        total(alert).alias("exposure"),
        F.array_sort(found).alias("rule_families"),
        F.count_if(~alert).alias("review_transactions"),
        total(~alert).alias("review_amount"),
    )


def alert_case_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's alerts as investigation cases, with the transactions to
    review around them.  Every case's transactions are written out."""
    utc(spark)
    out = f"{out_dir or run_dir(spark, 'cases')}/listing"
    case_listing(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return case_summary(spark.read.parquet(out))


def compromised_merchants(h: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Merchants where accounts paid without fraud in the ``lookback_days``
    before their first fraud.

    Rows are merged per merchant and account before anything is counted, so a
    busy account weighs one row per merchant.
    """
    first = h.where("is_fraud = 1").groupBy("account_id").agg(F.min("timestamp").alias("first_fraud"))
    paid = h.where("is_fraud = 0").select("merchant_id", "account_id", "timestamp").join(first, "account_id", "left")
    since = F.col("first_fraud") - _hours(24 * lookback_days)
    exposed = F.when((F.col("timestamp") >= since) & (F.col("timestamp") < F.col("first_fraud")), F.col("timestamp"))
    pairs = paid.groupBy("merchant_id", "account_id").agg(F.min(exposed).alias("first"), F.max(exposed).alias("last"))
    merchants = pairs.groupBy("merchant_id").agg(
        F.count("first").alias("victims"), F.count("*").alias("accounts"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"),
    )
    return merchants.where("victims > 0").select(
        "merchant_id", "victims", "accounts", (F.col("victims") / F.col("accounts")).alias("victim_share"), "first_exposure", "last_exposure"
    )


def common_point_of_compromise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that many accounts visited shortly before their first fraud."""
    utc(spark)
    return compromised_merchants(tables.history(spark, tables_dir))
