"""Dashboard analytics over stored history and alerts: calendar, period
change, rule families, rankings, slices and seasonality.

Rates, means and distinct counts do not add across days, so every measure
here is computed from the atomic rows, never from the daily views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.measures import exact_sum, mean_even, money, pct, fraud
from riskline.functions.text import families, reason_family
from riskline.session import utc
from riskline.sources import tables



def _reasons() -> Column:
    return F.coalesce(F.col("reasons"), F.array().cast("array<string>"))


# Calendar.


def calendar(first: Column, last: Column, source: DataFrame) -> DataFrame:
    """Gap-free calendar between two date columns of a one-row frame."""
    days = source.select(F.explode(F.sequence(first, last)).alias("date"))
    dom = F.dayofmonth("date")
    wd = F.weekday("date")
    mon = F.month("date")
    day_factor = F.when(dom.between(14, 16), 1.40).when(dom.between(28, 31), 1.45).otherwise(1.0)
    week_factor = F.when(wd == 0, 0.85).when(wd.isin(4, 5), 1.30).when(wd == 6, 1.10).otherwise(1.0)
    season = F.when((mon == 2) & dom.between(12, 15), 1.30).when(mon.isin(7, 8), 1.15).otherwise(1.0)
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        mon.cast("int").alias("month"),
        dom.cast("int").alias("day"),
        F.date_sub("date", wd).alias("week_start"),
        wd.cast("int").alias("weekday"),
        (wd >= 5).alias("is_weekend"),
        F.when(dom.between(14, 16), "mid_month").when(dom.between(28, 31), "month_end").otherwise("ordinary").alias("day_class"),
        (day_factor * week_factor * season).cast("double").alias("multiplier"),
    )


def history_calendar(h: DataFrame) -> DataFrame:
    """Calendar over the history's first to last UTC date; empty history
    gives no rows."""
    span = h.agg(F.min(F.to_date("timestamp")).alias("_a"), F.max(F.to_date("timestamp")).alias("_b")).where(
        F.col("_a").isNotNull()
    )
    return calendar(F.col("_a"), F.col("_b"), span)


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free calendar with week, weekday, day classes and volume multiplier."""
    utc(spark)
    return history_calendar(tables.history(spark, tables_dir))


# Period change.


def period_change(h: DataFrame) -> DataFrame:
    """Month-over-month KPIs, empty months included."""
    month = F.trunc(F.to_date("timestamp"), "month")
    agg = h.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud()).alias("f"),
        exact_sum(F.when(fraud(), F.col("amount"))).alias("fs"),
        F.count_distinct(F.when(fraud(), F.col("account_id"))).alias("ca"),
        F.sum("risk_score").alias("rs"),
    )
    span = agg.agg(F.min("month").alias("_a"), F.max("month").alias("_b")).where(F.col("_a").isNotNull())
    months = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = months.join(agg, "month", "left").select(
        "month",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transactions"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.coalesce(F.col("fs"), F.lit(0).cast("decimal(22,2)"))).alias("exposure"),
        F.coalesce(F.col("ca"), F.lit(0)).cast("bigint").alias("compromised_accounts"),
        mean_even(F.col("rs"), F.col("n"), 1).alias("avg_risk_score"),
    )
    w = Window.orderBy("month")
    cols = ["month"]
    for x in ("transactions", "fraud_rate_pct", "exposure", "compromised_accounts", "avg_risk_score"):
        prev = F.lag(x).over(w)
        # Dividing before scaling keeps 19 fractional digits, so the
        # half-even rounding to 2 places sees the exact ratio.
        d = F.col(x).cast("decimal(18,2)") - prev.cast("decimal(18,2)")
        change = F.bround(F.try_divide(d, prev.cast("decimal(18,2)")) * 100, 2).cast("double")
        cols += [F.col(x), prev.alias(f"prev_{x}"), F.when(prev != 0, change).alias(f"{x}_change_pct")]
    return m.select(*cols)


def kpi_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month KPIs with previous month and change."""
    utc(spark)
    return period_change(tables.history(spark, tables_dir))


# Rule families.


def rule_family_exposure(h: DataFrame) -> DataFrame:
    """Fraud exposure per rule family; a row counts once per family."""
    fr = h.where(fraud()).select("account_id", "amount", F.explode(F.array_distinct(families(_reasons()))).alias("rule_family"))
    agg = fr.groupBy("rule_family").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("s"), F.count_distinct("account_id").alias("acc")
    )
    return agg.select(
        "rule_family",
        F.col("n").cast("bigint").alias("occurrences"),
        money(F.col("s")).alias("exposed_amount"),
        F.col("acc").cast("bigint").alias("accounts"),
    )


def exposure_by_rule_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud exposure by attack type, all burst sizes merged."""
    utc(spark)
    return rule_family_exposure(tables.history(spark, tables_dir))


def alert_rule_counts(a: DataFrame) -> DataFrame:
    """Per rule family: reason entries over all alerts and alerts holding it."""
    fam = a.select(families(_reasons()).alias("_fams"))
    per_alert = fam.select(
        F.explode(F.array_distinct("_fams")).alias("rule_family"), "_fams"
    ).select("rule_family", F.size(F.filter("_fams", lambda x: x == F.col("rule_family"))).alias("_k"))
    agg = per_alert.groupBy("rule_family").agg(F.sum("_k").alias("ap"), F.count(F.lit(1)).alias("al"))
    return agg.select("rule_family", F.col("ap").cast("bigint").alias("appearances"), F.col("al").cast("bigint").alias("alerts"))


def alerts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rule family appears in alerts."""
    utc(spark)
    return alert_rule_counts(tables.alerts(spark, tables_dir))


def family_pairs(a: DataFrame) -> DataFrame:
    """Unordered pairs of distinct rule families on the same alert.

    Pairs are formed inside each alert's own reason list, so the work per
    alert is bounded by that one row."""
    fams = a.select("amount", F.array_sort(F.array_distinct(families(_reasons()))).alias("_f"))
    pairs = fams.select(
        "amount",
        F.explode(
            F.flatten(
                F.transform(
                    "_f",
                    lambda x, i: F.transform(
                        F.slice("_f", i + 2, F.greatest(F.size("_f") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("family_a"), y.alias("family_b")),
                    ),
                )
            )
        ).alias("_p"),
    )
    agg = pairs.groupBy(F.col("_p.family_a").alias("family_a"), F.col("_p.family_b").alias("family_b")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("s")
    )
    return agg.select("family_a", "family_b", F.col("n").cast("bigint").alias("alerts"), money(F.col("s")).alias("exposure"))


def rule_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule families fire together on the same alert."""
    utc(spark)
    return family_pairs(tables.alerts(spark, tables_dir))


# Dimensions and rankings.


def dimension_risk(h: DataFrame) -> DataFrame:
    """Whole-period volume, fraud rate, exposure and exposure share per
    merchant category and per city."""
    both = h.select(
        F.explode(
            F.array(
                F.struct(F.lit("merchant_category").alias("dimension"), F.col("merchant_category").alias("value")),
                F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
            )
        ).alias("_d"),
        "is_fraud",
        "amount",
    ).select("_d.dimension", "_d.value", "is_fraud", "amount")
    agg = both.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud()).alias("f"), exact_sum(F.when(fraud(), F.col("amount"))).alias("fs")
    )
    total = agg.groupBy("dimension").agg(F.sum("fs").alias("_all"))
    out = agg.join(F.broadcast(total), "dimension")
    return out.select(
        "dimension",
        "value",
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
        money(F.col("fs")).alias("fraud_amount"),
        F.bround(F.try_divide(F.col("fs") * 100, F.col("_all").cast("decimal(38,2)")), 2).cast("double").alias("exposure_share_pct"),
    )


def risk_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, fraud rate, exposure and share per category and per city."""
    utc(spark)
    return dimension_risk(tables.history(spark, tables_dir))


def triage(a: DataFrame) -> DataFrame:
    """Alert desk headline cards, one row also for no alerts."""
    agg = a.agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("amount")).alias("s"),
        F.count_distinct("account_id").alias("acc"),
        F.count_if(F.col("risk_score").between(95, 100)).alias("crit"),
    )
    return agg.select(
        F.col("n").cast("bigint").alias("alerts"),
        money(F.col("s")).alias("exposure"),
        F.col("acc").cast("bigint").alias("accounts"),
        F.col("crit").cast("bigint").alias("critical_alerts"),
    )


def triage_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert count, exposure, distinct accounts and critical alerts."""
    utc(spark)
    return triage(tables.alerts(spark, tables_dir))


def newest_alerts(a: DataFrame, k: int = 50) -> DataFrame:
    """The newest ``k`` alerts (a distributed top-k), ranked 1 = newest."""
    order = [F.desc("timestamp"), F.asc("transaction_id"), F.asc("alert_id")]
    top = a.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        "alert_id",
        F.date_trunc("second", "timestamp").alias("alert_datetime"),
        "account_id",
        "city",
        F.col("amount").cast("double").alias("amount"),
        "risk_score",
        F.array_join(_reasons(), " | ").alias("fraud_reasons"),
        F.coalesce(F.col("risk_score").between(95, 100), F.lit(False)).alias("is_critical"),
    )


def incident_queue(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The newest fifty alerts, marking critical scores."""
    utc(spark)
    return newest_alerts(tables.alerts(spark, tables_dir), k)


def dense_rank_desc(df: DataFrame, col: str, name: str = "rank") -> DataFrame:
    """Dense rank by ``col`` descending without a single-task window over all
    rows: only the distinct values of ``col`` are ranked, then joined back."""
    values = df.select(col).distinct()
    ranks = values.select(col, F.dense_rank().over(Window.orderBy(F.desc(col))).cast("int").alias(name))
    return df.join(ranks, col)


def place_ranking(a: DataFrame) -> DataFrame:
    agg = a.groupBy("country", "city").agg(F.count(F.lit(1)).alias("incidents"), exact_sum(F.col("amount")).alias("s"))
    agg = agg.select("country", "city", F.col("incidents").cast("bigint"), money(F.col("s")).alias("exposure"))
    return dense_rank_desc(agg, "incidents").select("country", "city", "incidents", "exposure", "rank")


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places ranked by number of alerts (dense rank)."""
    utc(spark)
    return place_ranking(tables.alerts(spark, tables_dir))


def merchant_ranking(h: DataFrame, k: int = 100) -> DataFrame:
    agg = h.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud()).alias("f"), exact_sum(F.when(fraud(), F.col("amount"))).alias("fs")
    ).where(F.col("f") >= 1)
    order = [F.desc("fs"), F.desc("f"), F.asc("merchant_id")]
    top = agg.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select(
        "rank",
        "merchant_id",
        F.col("n").cast("bigint").alias("transactions"),
        F.col("f").cast("bigint").alias("fraud_count"),
        money(F.col("fs")).alias("fraud_amount"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
    )


def merchant_risk_ranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top merchants by fraud exposure."""
    utc(spark)
    return merchant_ranking(tables.history(spark, tables_dir), k)


def daily_top_accounts(h: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """Per date, the top ``k`` accounts by transactions (ties by account).

    A two-level top-k: candidates are first cut to ``k`` per (date, account
    hash bucket), so no single task ranks a whole day's accounts."""
    per = h.groupBy(F.to_date("timestamp").alias("date"), "account_id").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum(F.col("amount")).alias("s")
    )
    day = h.groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("_day"))
    order = [F.desc("transactions"), F.asc("account_id")]
    per = per.withColumn("_b", F.pmod(F.xxhash64("account_id"), F.lit(spread)))
    cand = per.withColumn("_r", F.row_number().over(Window.partitionBy("date", "_b").orderBy(*order))).where(F.col("_r") <= k)
    top = cand.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order))).where(F.col("rank") <= k)
    out = top.join(day, "date")
    return out.select(
        "date",
        F.col("rank").cast("int"),
        "account_id",
        F.col("transactions").cast("bigint"),
        money(F.col("s")).alias("amount"),
        pct(F.col("transactions"), F.col("_day")).alias("share_pct"),
    )


def heavy_hitter_accounts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Daily top ten accounts by number of transactions."""
    utc(spark)
    return daily_top_accounts(tables.history(spark, tables_dir), k)


# Slices.


def slice_alerts(h: DataFrame, a: DataFrame, first: str, last: str, category: str, family: str) -> DataFrame:
    """Alerts of the transactions in one dashboard filter set.

    The filters apply to history; the alerts, which have no category, follow
    through a semi join on transaction id."""
    d = F.to_date("timestamp")
    hs = h.where(
        (d >= F.lit(first).cast("date"))
        & (d <= F.lit(last).cast("date"))
        & (F.col("merchant_category") == category)
        & F.exists(_reasons(), lambda r: reason_family(r) == family)
    ).select("transaction_id")
    out = a.join(hs, "transaction_id", "left_semi")
    return out.select(
        "alert_id", "transaction_id", "account_id", "timestamp", F.col("amount").cast("double").alias("amount"), "risk_score", "city"
    )


def star_slice(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2025-06-01",
    last: str = "2025-08-31",
    category: str = "ELECTRONICS",
    family: str = "HIGH_VELOCITY_BURST",
) -> DataFrame:
    """Apply one dashboard filter set to history and carry it to the alerts."""
    utc(spark)
    return slice_alerts(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir), first, last, category, family)


# Seasonality.


def _weekday_days(first: Column, last: Column, w: Column) -> Column:
    """Number of dates in [first, last] whose weekday (Monday 0) is ``w``."""
    lead = F.pmod(w - F.weekday(first), F.lit(7))
    span = F.datediff(last, first)
    return F.when(lead > span, F.lit(0)).otherwise(F.floor((span - lead) / 7) + 1)


def seasonality(h: DataFrame) -> DataFrame:
    """Hourly and weekday profile: share of volume, volume per calendar day
    and fraud rate; every hour 0-23 and weekday 0-6 is present.

    Calendar days are those from the first to the last date of history; the
    31 profile rows are generated from one row of totals, and the grouped
    counts are joined onto them."""
    rows = h.select(F.hour("timestamp").alias("_h"), F.weekday("timestamp").alias("_w"), "is_fraud", "timestamp")
    stats = rows.agg(
        F.count(F.lit(1)).alias("_all"), F.min(F.to_date("timestamp")).alias("_a"), F.max(F.to_date("timestamp")).alias("_b")
    )
    cells = [F.struct(F.lit("hour").alias("profile"), F.lit(i).alias("value")) for i in range(24)]
    cells += [F.struct(F.lit("weekday").alias("profile"), F.lit(i).alias("value")) for i in range(7)]
    grid = stats.select("_all", "_a", "_b", F.explode(F.array(*cells)).alias("_c")).select(
        "_all", "_a", "_b", "_c.profile", "_c.value"
    )
    by = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("hour").alias("profile"), F.col("_h").alias("value")),
                F.struct(F.lit("weekday").alias("profile"), F.col("_w").alias("value")),
            )
        ).alias("_p"),
        "is_fraud",
    ).groupBy(F.col("_p.profile").alias("profile"), F.col("_p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud()).alias("f")
    )
    g = grid.join(by, ["profile", "value"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    days = F.when(F.col("profile") == "hour", F.datediff("_b", "_a") + 1).otherwise(
        _weekday_days(F.col("_a"), F.col("_b"), F.col("value"))
    )
    return g.select(
        "profile",
        F.col("value").cast("int"),
        n.cast("bigint").alias("transactions"),
        pct(n, F.col("_all")).alias("share_pct"),
        F.bround(F.try_divide(n.cast("decimal(18,0)"), days.cast("decimal(18,0)")), 2).cast("double").alias("per_day"),
        pct(F.col("f"), F.col("n")).alias("fraud_rate_pct"),
    )


def seasonality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and weekday patterns in stored history."""
    utc(spark)
    return seasonality(tables.history(spark, tables_dir))
