"""Jobs over the transaction topic: decoding, validation, features and
scoring.  Each takes a session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline import config
from riskline.config import DEFAULT_PATTERN, DEFAULT_RULES
from riskline.functions.measures import pct, round_even
from riskline.operators import features, scoring
from riskline.plans.inputs import checked_topic, scored, sequenced, staged, transactions, valid_topic
from riskline.session import run_dir, utc
from riskline.sources import contract, messages, tables


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message by the fixed schema without validating it; the
    text is kept so unparseable messages can be inspected."""
    utc(spark)
    t = messages.with_text(tables.topic(spark, tables_dir))
    p = contract.parsed(t.withColumn("value_text", F.col("raw_text")), "value_text")
    return p.select(
        "msg_offset",
        F.col("msg_key").cast("string").alias("msg_key"),
        "value_text",
        "is_parsed",
        "transaction_id",
        "account_id",
        "timestamp",
        "amount",
        "currency",
        F.col("category").alias("merchant_category"),
        "latitude",
        "longitude",
        "city",
        "country",
        "device_id",
        "channel",
    )


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time instants of the parsed timestamp texts."""
    utc(spark)
    t = messages.with_text(tables.topic(spark, tables_dir))
    p = contract.parsed(t)
    p = p.where(F.col("is_parsed") & (F.col("_t_timestamp") == "STRING"))
    return p.select(
        "msg_offset",
        F.col("timestamp").alias("timestamp_text"),
        contract.event_time(F.col("timestamp")).alias("event_time"),
        contract.has_offset(F.col("timestamp")).alias("has_offset"),
    )


def validate_contract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the topic into valid transactions and quarantined messages.

    One pass writes every message, once, under ``outcome=valid`` or
    ``outcome=quarantine`` (with its text and violations); the valid side is
    returned from the written table.
    """
    out = out_dir or run_dir(spark, "validate_contract")
    checked = checked_topic(spark, tables_dir)
    outcome = F.when(F.size("violations") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    split = checked.select("msg_offset", "broker_ts", "raw_text", *contract.VALID_COLUMNS, "violations").withColumn("outcome", outcome)
    split.write.mode("overwrite").partitionBy("outcome").parquet(out)
    valid = spark.read.schema(split.schema).parquet(out).where(F.col("outcome") == "valid")
    return valid.select("msg_offset", *contract.VALID_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined side written by :func:`validate_contract`."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == "quarantine").select(
        "msg_offset", "broker_ts", "raw_text", "violations"
    )


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per broken rule and UTC day of arrival.

    One pass over the topic: every message counts under each rule it breaks
    and once under its day (a null rule), so the daily totals come from the
    same few rows as the counts."""
    rules = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("violations"))
    counts = (
        checked_topic(spark, tables_dir)
        .select(F.to_date("broker_ts").alias("arrival_date"), F.explode(rules).alias("rule"))
        .groupBy("arrival_date", "rule")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    day_total = F.max(F.when(F.col("rule").isNull(), F.col("messages"))).over(Window.partitionBy("arrival_date"))
    return (
        counts.withColumn("_all", day_total)
        .where(F.col("rule").isNotNull())
        .select("arrival_date", "rule", F.col("messages").cast("bigint"), pct(F.col("messages"), F.col("_all")).alias("share_pct"))
    )


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid transaction once, from its first delivery."""
    tx = transactions(spark, tables_dir)
    return tx.select(
        "transaction_id",
        "msg_offset",
        "account_id",
        "event_time",
        "amount",
        "category",
        "city",
        F.col("copies").cast("bigint"),
    )


def previous_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the place and time of the account's previous one."""
    seq = sequenced(spark, tables_dir)
    return seq.select("transaction_id", "account_id", "event_time", "prev_lat", "prev_lon", "prev_time")


def leg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, gap and speed of the leg from the previous transaction."""
    legs = scoring.with_legs(sequenced(spark, tables_dir))
    return legs.select("transaction_id", "account_id", "distance_km", "gap_s", "speed_kmh")


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs too fast and too long to travel."""
    legs = scoring.with_legs(sequenced(spark, tables_dir))
    return legs.select(
        "transaction_id", "account_id", "distance_km", "speed_kmh", scoring.travel_flag().alias("is_impossible_travel")
    )


def velocity_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's transactions in the ten minutes ending at each one."""
    seq = sequenced(spark, tables_dir)
    return seq.select("transaction_id", "account_id", "event_time", "velocity_count")


def velocity_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's velocity: valid messages of the same account in the
    same arrival minute, repeats included."""
    v = valid_topic(spark, tables_dir).withColumn("batch_minute", F.date_trunc("minute", "broker_ts"))
    w = Window.partitionBy("batch_minute", "account_id")
    return v.select("msg_offset", "batch_minute", "account_id", F.count(F.lit(1)).over(w).cast("bigint").alias("velocity_count"))


def velocity_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed ten-minute buckets against the trailing window."""
    seq = features.tumbling_counts(sequenced(spark, tables_dir))
    missed = (F.col("velocity_count") > DEFAULT_RULES.velocity_threshold) & (
        F.col("bucket_count") <= DEFAULT_RULES.velocity_threshold
    )
    return seq.select(
        "transaction_id", "account_id", "bucket_start", "bucket_count", "velocity_count", missed.alias("missed_by_tumbling")
    )


def burst_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every burst member with the size of the fullest window holding it."""
    seq = features.burst_size(sequenced(spark, tables_dir))
    return seq.select("transaction_id", "account_id", "velocity_count", F.col("burst_size").cast("bigint"))


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home place, usual device, channel and currency, and last location."""
    return features.account_profiles(transactions(spark, tables_dir))


def unknown_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First use of a device by an account with earlier transactions."""
    seq = features.unknown_device(sequenced(spark, tables_dir))
    return seq.select("transaction_id", "account_id", "device_id", "is_unknown_device")


def midnight_cashout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Off-hours activity and large off-hours cash advances."""
    tx = features.off_hours(transactions(spark, tables_dir))
    cashout = F.col("is_off_hours") & (F.col("category") == "CASH_ADVANCE") & (
        F.col("amount") >= DEFAULT_RULES.high_amount
    )
    return tx.select("transaction_id", "account_id", "event_time", "is_off_hours", F.coalesce(cashout, F.lit(False)).alias("is_cashout"))


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid transaction with the live rules."""
    return scoring.history_rows(scored(spark, tables_dir), extra=("velocity_count",)).select(
        *scoring.HISTORY_COLUMNS[:12], "velocity_count", "risk_score", "is_fraud", "reasons"
    )


def scored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored transactions in the stored-history layout."""
    return scoring.history_rows(scored(spark, tables_dir))


def to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged scored rows as alerts with ids derived from the transaction."""
    return scoring.alert_rows(scored_history(spark, tables_dir))


def pattern_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = sequenced(spark, tables_dir)
    seq = scoring.with_legs(seq).withColumn("is_impossible_travel", scoring.travel_flag())
    seq = features.unknown_device(features.burst_size(seq))
    seq = features.off_hours(seq, DEFAULT_PATTERN.off_hours_first, DEFAULT_PATTERN.off_hours_last)
    return scoring.with_pattern_score(seq)


def pattern_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score on the historical pattern scale."""
    return pattern_scored(spark, tables_dir).select("transaction_id", "account_id", "pattern_score", "is_fraud", "reasons")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows whose labels object is present; a null flag counts as
    false and a null type as NONE."""
    s = scored(spark, tables_dir)
    s = s.where(F.col("has_labels"))
    return s.select(
        "risk_score",
        "is_fraud",
        F.coalesce(F.col("is_simulated_fraud"), F.lit(False)).alias("label"),
        F.coalesce(F.col("anomaly_type"), F.lit("NONE")).alias("anomaly_type"),
    )


def label_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule flag against ground truth, per anomaly type and overall (the row
    with a null type)."""
    lab = _labelled(spark, tables_dir)
    f = F.col("is_fraud") == 1
    y = F.col("label")
    agg = lab.rollup("anomaly_type").agg(
        F.count_if(f & y).alias("tp"),
        F.count_if(f & ~y).alias("fp"),
        F.count_if(~f & y).alias("fn"),
        F.count_if(~f & ~y).alias("tn"),
    )
    return agg.select(
        "anomaly_type",
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
        round_even(F.try_divide(F.col("tp").cast("decimal(18,0)"), (F.col("tp") + F.col("fp")).cast("decimal(18,0)")), 4).alias("precision"),
        round_even(F.try_divide(F.col("tp").cast("decimal(18,0)"), (F.col("tp") + F.col("fn")).cast("decimal(18,0)")), 4).alias("recall"),
    )


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = tuple(range(0, 101, 10))) -> DataFrame:
    """Precision and recall as the fraud threshold on the rule score moves.
    One aggregation pass with a pair of counters per threshold."""
    lab = _labelled(spark, tables_dir)
    aggs = [F.count_if(F.col("label")).alias("_pos")]
    for t in thresholds:
        flagged = F.col("risk_score") > t
        aggs += [F.count_if(flagged).alias(f"_f{t}"), F.count_if(flagged & F.col("label")).alias(f"_t{t}")]
    one = lab.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_f{t}").alias("flagged"), F.col(f"_t{t}").alias("tp")) for t in thresholds])
    )
    long = one.select("_pos", rows.alias("r")).select("_pos", "r.*")
    return long.select(
        F.col("threshold").cast("int"),
        F.col("flagged").cast("bigint"),
        F.col("tp").cast("bigint"),
        round_even(F.try_divide(F.col("tp").cast("decimal(18,0)"), F.col("flagged").cast("decimal(18,0)")), 4).alias("precision"),
        round_even(F.try_divide(F.col("tp").cast("decimal(18,0)"), F.col("_pos").cast("decimal(18,0)")), 4).alias("recall"),
    )


def travel_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs = scoring.with_legs(sequenced(spark, tables_dir))
    return legs.where(scoring.travel_flag()).select(
        "transaction_id",
        "account_id",
        F.col("prev_city").alias("from_city"),
        F.col("prev_country").alias("from_country"),
        F.col("city").alias("to_city"),
        F.col("country").alias("to_country"),
        "prev_time",
        "event_time",
        "distance_km",
        "speed_kmh",
        "amount",
    )


def travel_legs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every impossible-travel leg with origin, destination, distance and speed."""
    return travel_legs(spark, tables_dir)


def travel_route_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City pairs that most often appear as impossible-travel legs."""
    legs = travel_legs(spark, tables_dir)
    return legs.groupBy("from_country", "from_city", "to_country", "to_city").agg(
        F.count(F.lit(1)).cast("bigint").alias("legs"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.sum(F.col("amount").cast("decimal(20,6)")).cast("double").alias("amount"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )


def amount_outliers(spark: SparkSession, tables_dir: str, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Transactions far above their own account's usual amount.

    Per-account moments are one grouped aggregate (merged map-side); the
    join back is planned by Spark, and adaptive execution splits the busy
    accounts' side."""
    tx = transactions(spark, tables_dir)
    stats = tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("account_mean"), F.stddev_pop("amount").alias("account_std")
    ).where((F.col("_n") >= min_rows) & (F.col("account_std") > 0))
    j = tx.join(stats, "account_id")
    j = j.where(F.col("amount") > F.col("account_mean") + F.lit(z_limit) * F.col("account_std"))
    return j.select(
        "transaction_id",
        "account_id",
        "amount",
        "account_mean",
        "account_std",
        ((F.col("amount") - F.col("account_mean")) / F.col("account_std")).alias("z"),
    )


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per category (rank error 1/accuracy)."""
    tx = transactions(spark, tables_dir)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = tx.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("transactions"), q.alias("_q"))
    return agg.select(
        "category", "transactions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def burst_episodes(spark: SparkSession, tables_dir: str, min_rows: int = 4) -> DataFrame:
    """Activity episodes split by ten quiet minutes that hold a burst."""
    ep = features.episodes(sequenced(spark, tables_dir))
    agg = ep.groupBy("account_id", "episode_start_us").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum(F.col("amount").cast("decimal(20,6)")).cast("double").alias("amount"),
        F.max("velocity_count").cast("bigint").alias("max_velocity"),
        F.count_distinct("city").cast("bigint").alias("cities"),
    )
    return agg.where(F.col("transactions") >= min_rows).drop("episode_start_us")


def publish_keyed_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int = 12) -> DataFrame:
    """Encode valid transactions as JSON messages keyed by account and write
    them, one folder per topic partition, ordered by time within each
    account.  Returns the written messages."""
    from riskline.sources.publish import keyed_messages, write_messages

    out = out_dir or run_dir(spark, "publish_keyed_json")
    msgs = keyed_messages(transactions(spark, tables_dir), partitions)
    write_messages(msgs, out)
    return spark.read.schema(msgs.schema).json(out).select("key", "value", "partition_id", "seq", "transaction_id")


def late_arrival_audit(spark: SparkSession, tables_dir: str, delay_s: int = 300) -> DataFrame:
    """Messages arriving behind a five-minute watermark over arrival minutes."""
    from riskline.streaming.replay import with_minute_watermark

    columns = ("msg_offset", "transaction_id", "account_id", "event_time", "broker_ts")
    v = with_minute_watermark(staged(spark, valid_topic(spark, tables_dir).select(*columns), "arrivals"), delay_s)
    late = v.where(F.col("event_time") < F.col("watermark"))
    return late.select(
        "msg_offset",
        "transaction_id",
        "account_id",
        "event_time",
        "broker_ts",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1e6).alias("lateness_s"),
        ((F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1e6).alias("arrival_delay_s"),
    )


def ingest_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay between event time and broker time per arrival hour."""
    from riskline.functions.percentiles import exact_percentiles

    v = valid_topic(spark, tables_dir).select(
        F.date_trunc("hour", "broker_ts").alias("arrival_hour"),
        ((F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1e6).alias("delay"),
    )
    v = staged(spark, v, "delays")
    pcts = exact_percentiles(v, "arrival_hour", "delay", {"p50_delay_s": 0.5, "p99_delay_s": 0.99})
    agg = v.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > 600).cast("bigint").alias("late_10m"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("ahead"),
    )
    return agg.join(pcts, "arrival_hour").select(
        "arrival_hour", "messages", "p50_delay_s", "p99_delay_s", "max_delay_s", "late_10m", "ahead"
    )


def daily_kpi_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fraud rate and exposure straight from raw topic messages."""
    from riskline.plans.gold import daily_kpis

    return daily_kpis(scored_history(spark, tables_dir))


def warehouse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored history rows laid out for the external SQL table, reasons as
    JSON array text."""
    h = scored_history(spark, tables_dir)
    return h.select(
        "transaction_id",
        "account_id",
        "timestamp",
        "amount",
        "merchant_category",
        "city",
        "country",
        "device_id",
        "risk_score",
        "is_fraud",
        F.to_json("reasons").alias("reasons_json"),
    )
