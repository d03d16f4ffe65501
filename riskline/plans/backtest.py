"""Replaying all raw transactions under several rule sets, to compare them before
one goes live."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.config import DEFAULT_PATTERN, DEFAULT_RULES, RuleConfig
from riskline.functions.measures import exact_ratio, round_even
from riskline.operators import features, scoring
from riskline.plans.rebuild import received, unique_transactions
from riskline.session import stage

#: The live rules and two proposals: bursts within a minute, and fraud from 80.
RULE_SETS = {
    "live": DEFAULT_RULES,
    "live_60s": replace(DEFAULT_RULES, lookback_s=60),
    "live_from_80": replace(DEFAULT_RULES, fraud_threshold=79),
}
PATTERN = "pattern"


def flagged_by_rule_set(tx: DataFrame, rule_sets: dict[str, RuleConfig] = RULE_SETS) -> DataFrame:
    """Add ``flags``, an array of (``rule_set``, ``flagged``): each given rule set
    and the historical pattern scale.

    The account sequence is built once.  A rule set with another look-back adds
    one count to it.
    """
    seq = scoring.with_legs(features.account_sequence(tx)).withColumn("is_impossible_travel", scoring.travel_flag())
    seq = features.off_hours(features.unknown_device(features.burst_size(seq)), DEFAULT_PATTERN.off_hours_first, DEFAULT_PATTERN.off_hours_last)
    rows = scoring.with_pattern_score(seq).withColumn("flagged_0", F.col("is_fraud") == 1)
    rows = rows.withColumn(f"velocity_{DEFAULT_RULES.lookback_s}", F.col("velocity_count"))
    for seconds in {cfg.lookback_s for cfg in rule_sets.values()} - {DEFAULT_RULES.lookback_s}:
        rows = features.trailing_count(rows, f"velocity_{seconds}", seconds)
    for i, cfg in enumerate(rule_sets.values(), 1):
        rows = scoring.with_rule_score(rows.withColumn("velocity_count", F.col(f"velocity_{cfg.lookback_s}")), cfg)
        rows = rows.withColumn(f"flagged_{i}", F.col("is_fraud") == 1)
    flags = [F.struct(F.lit(name).alias("rule_set"), F.col(f"flagged_{i}").alias("flagged")) for i, name in enumerate([PATTERN, *rule_sets])]
    return rows.select(*tx.columns, F.array(*flags).alias("flags"))


def monthly_comparison(flagged: DataFrame) -> DataFrame:
    """Judge each rule set's flags by the labels, per UTC month.  Rows without
    labels were scored but aren't judged."""
    label = F.coalesce(F.col("is_simulated_fraud"), F.lit(False))
    month = F.trunc("event_time", "month").alias("month")
    rows = flagged.where("has_labels").select(month, "account_id", F.col("amount").cast("decimal(20,6)"), label.alias("y"), F.inline("flags"))
    f, y = F.col("flagged"), F.col("y")
    total = lambda which: F.sum(F.when(which, F.col("amount")).otherwise(0))
    # First per account, so that disturbed accounts are counted without a distinct shuffle of all rows.
    accounts = rows.groupBy("rule_set", "month", "account_id").agg(
        F.count("*").alias("labelled"), F.count_if(f & y).alias("tp"), F.count_if(f & ~y).alias("fp"), F.count_if(~f & y).alias("fn"),
        total(f & y).alias("caught"), total(~f & y).alias("lost"),
    )
    sums = [F.sum(c).alias(c) for c in ("labelled", "tp", "fp", "fn", "caught", "lost")]
    months = accounts.groupBy("rule_set", "month").agg(*sums, F.count_if(F.col("fp") > 0).alias("disturbed_accounts"))
    share = lambda other: round_even(exact_ratio(F.col("tp"), F.col("tp") + F.col(other)), 4)
    return months.select(
        "rule_set", "month", "labelled", "tp", "fp", "fn", share("fp").alias("precision"), share("fn").alias("recall"),
        F.col("caught").cast("double").alias("caught_amount"), F.col("lost").cast("double").alias("lost_amount"), "disturbed_accounts",
    )


def rule_set_backtest(spark: SparkSession, tables_dir: str, rule_sets: dict[str, RuleConfig] = RULE_SETS) -> DataFrame:
    """Fraud caught, money lost and customers disturbed per month and rule set,
    over everything that archive and topic hold."""
    tx = stage(unique_transactions(received(spark, tables_dir)), "transactions")
    return monthly_comparison(flagged_by_rule_set(tx, rule_sets))
