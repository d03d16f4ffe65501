"""The detection rules and the two scoring scales, as column expressions.

Features (previous place, trailing velocity, burst size, device novelty)
come from :mod:`riskline.operators.features`; this module only turns them
into flags, scores, reasons and the stored row layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline import config
from riskline.config import DEFAULT_PATTERN, DEFAULT_RULES, PatternConfig, RuleConfig
from riskline.functions.geo import haversine_km
from riskline.functions.text import uuid_from_md5

#: What scoring and the history layout read of a transaction.
SCORING_COLUMNS = (
    "transaction_id",
    "account_id",
    "event_time",
    "amount",
    "currency",
    "merchant_id",
    "category",
    "latitude",
    "longitude",
    "city",
    "country",
    "device_id",
)
HISTORY_COLUMNS = (
    "transaction_id",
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
ALERT_COLUMNS = (
    "alert_id",
    "transaction_id",
    "account_id",
    "timestamp",
    "amount",
    "risk_score",
    "reasons",
    "latitude",
    "longitude",
    "city",
    "country",
)


def with_legs(df: DataFrame, time_col: str = "event_time", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``distance_km``, ``gap_s`` and ``speed_kmh`` of the leg from the
    previous row (``prev_lat``, ``prev_lon``, ``prev_time``).

    No previous row gives distance and speed 0.  The gap is absolute, with
    fractions; a gap of exactly 0 counts as 1 second.
    """
    has_prev = F.col("prev_time").isNotNull()
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col(lat), F.col(lon))
    gap = F.abs(F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("prev_time"))) / F.lit(1_000_000.0)
    out = df.withColumn("distance_km", F.when(has_prev, dist).otherwise(F.lit(0.0)))
    out = out.withColumn("gap_s", F.when(gap == 0, F.lit(1.0)).otherwise(gap))
    return out.withColumn(
        "speed_kmh", F.when(has_prev, F.col("distance_km") / F.col("gap_s") * 3600.0).otherwise(F.lit(0.0))
    )


def travel_flag(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Impossible travel: faster than ``max_speed_kmh`` over more than
    ``min_distance_km``, both strict."""
    return F.coalesce(
        (F.col("speed_kmh") > cfg.max_speed_kmh) & (F.col("distance_km") > cfg.min_distance_km), F.lit(False)
    )


def with_rule_score(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES, amount_col: str = "amount") -> DataFrame:
    """Add ``is_impossible_travel``, ``risk_score``, ``is_fraud`` and ``reasons``.

    Needs ``with_legs`` columns and ``velocity_count``.  The high-amount test
    uses the unrounded amount, in whatever currency the row has.
    """
    out = df.withColumn("is_impossible_travel", travel_flag(cfg))
    travel = F.col("is_impossible_travel")
    burst = F.coalesce(F.col("velocity_count") > cfg.velocity_threshold, F.lit(False))
    high = F.coalesce(F.col(amount_col).cast("double") >= cfg.high_amount, F.lit(False))
    score = F.least(
        F.lit(cfg.max_score),
        F.when(travel, cfg.travel_weight).otherwise(0)
        + F.when(burst, cfg.velocity_weight).otherwise(0)
        + F.when(high, cfg.amount_weight).otherwise(0),
    )
    reasons = F.array_compact(
        F.array(
            F.when(travel, F.lit(config.REASON_TRAVEL)),
            F.when(burst, F.format_string(config.REASON_BURST_FORMAT, F.col("velocity_count"))),
            F.when(high, F.lit(config.REASON_AMOUNT)),
        )
    )
    out = out.withColumn("risk_score", score.cast("int")).withColumn("reasons", reasons)
    return out.withColumn("is_fraud", (F.col("risk_score") > cfg.fraud_threshold).cast("int"))


def history_rows(scored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stored history layout: time cut to milliseconds, amount rounded half
    up to 2 places, structs flattened."""
    return scored.select(
        "transaction_id",
        "account_id",
        F.date_trunc("millisecond", F.col("event_time")).alias("timestamp"),
        F.col("amount").try_cast("decimal(12,2)").alias("amount"),
        "currency",
        "merchant_id",
        F.col("category").alias("merchant_category"),
        "latitude",
        "longitude",
        "city",
        "country",
        "device_id",
        "risk_score",
        "is_fraud",
        "reasons",
        *extra,
    )


def alert_rows(history: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Alerts: the flagged history rows, with an id derived from the
    transaction so a rerun writes the same ids.  Flagged rows also stay in
    history."""
    return history.where(F.col("is_fraud") == 1).select(
        uuid_from_md5(F.col("transaction_id")).alias("alert_id"), *[c for c in ALERT_COLUMNS if c != "alert_id"], *extra
    )


def with_pattern_score(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES, p: PatternConfig = DEFAULT_PATTERN) -> DataFrame:
    """The historical pattern scale.

    Needs ``is_impossible_travel``, ``burst_size``, ``is_unknown_device``,
    ``is_off_hours`` and ``amount``.  Adds ``is_cashout``, ``pattern_score``,
    ``is_fraud`` and ``reasons``.
    """
    high = F.coalesce(F.col("amount") >= cfg.high_amount, F.lit(False))
    travel = F.coalesce(F.col("is_impossible_travel"), F.lit(False))
    device = F.coalesce(F.col("is_unknown_device"), F.lit(False))
    n = F.col("burst_size")
    burst = F.coalesce(n > cfg.velocity_threshold, F.lit(False))
    cashout = F.coalesce(
        F.col("is_off_hours") & (F.col("category") == p.cashout_category) & high, F.lit(False)
    )
    hi = F.when(high, p.high_bonus).otherwise(0)
    candidates = F.greatest(
        F.when(travel, p.travel_base + hi + F.when(device, p.device_bonus).otherwise(0)).otherwise(0),
        F.when(burst, p.burst_base + p.burst_per_event * n + hi).otherwise(0),
        F.when(cashout, p.cashout_score).otherwise(0),
        F.when(high, p.high_alone).otherwise(0),
    )
    reasons = F.array_compact(
        F.array(
            F.when(travel, F.lit(config.REASON_TRAVEL)),
            F.when(burst, F.format_string(config.REASON_BURST_FORMAT, n)),
            F.when(high, F.lit(config.REASON_AMOUNT)),
            F.when(travel & device, F.lit(config.REASON_DEVICE)),
            F.when(cashout, F.lit(config.REASON_OFF_HOURS)),
            F.when(cashout, F.lit(config.REASON_ATM)),
        )
    )
    out = df.withColumn("is_cashout", cashout)
    out = out.withColumn("pattern_score", F.least(F.lit(cfg.max_score), candidates).cast("int"))
    out = out.withColumn("is_fraud", (F.col("pattern_score") > cfg.fraud_threshold).cast("int"))
    return out.withColumn("reasons", reasons)
