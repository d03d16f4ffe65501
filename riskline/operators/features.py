"""Per-account sequence features, partitioned so a busy account cannot
overload one task.

Every window here is partitioned by ``(account_id, slice)``, where a slice is
a fixed span of event time (``RuleConfig.slice_s``).  What a row needs from
outside its slice is brought in two ways:

* rows within ``lookback_s`` of a slice edge are copied into the neighbouring
  slice as a *halo* (trailing counts look back, burst sizes look ahead);
* the last row of each slice is aggregated to one row per (account, slice)
  and carried forward over slices, a small table whatever the data size.

The results equal an ordinary window over the whole account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DEFAULT_RULES, RuleConfig

US = 1_000_000
PREV_FIELDS = ("latitude", "longitude", "event_time", "city", "country")


def with_slice(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES, time_col: str = "event_time") -> DataFrame:
    """Add ``event_us`` (epoch microseconds) and the time ``_slice``."""
    out = df.withColumn("event_us", F.unix_micros(F.col(time_col)))
    return out.withColumn("_slice", F.floor(F.col("event_us") / F.lit(cfg.slice_s * US)).cast("long"))


def _slice_window(*extra: str) -> Window:
    return Window.partitionBy("account_id", "_slice", *extra)


def account_sequence(
    df: DataFrame,
    cfg: RuleConfig = DEFAULT_RULES,
    time_col: str = "event_time",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Add the previous row's place and time and the trailing velocity.

    Rows are ordered per account by (``time_col``, ``transaction_id``).
    Adds ``prev_lat``, ``prev_lon``, ``prev_time``, ``prev_city``,
    ``prev_country`` (null on an account's first row), ``velocity_count``
    (the account's rows with time in [t - lookback, t], both ends and ties
    included), ``event_us`` and ``_slice``.  One shuffle on
    (account, slice), plus a small one for the carried last rows.
    """
    width = cfg.slice_s * US
    back = cfg.lookback_s * US
    base = with_slice(df, cfg, time_col)
    near_end = F.col("event_us") >= (F.col("_slice") + 1) * F.lit(width) - F.lit(back)
    slices = F.when(near_end, F.array(F.col("_slice"), F.col("_slice") + 1)).otherwise(F.array(F.col("_slice")))
    u = base.withColumn("_home", F.col("_slice")).withColumn("_slice", F.explode(slices))
    u = u.withColumn("_halo", F.col("_slice") != F.col("_home")).drop("_home")

    prev = F.struct(
        F.col(lat).alias("lat"),
        F.col(lon).alias("lon"),
        F.col(time_col).alias("time"),
        F.col("city").alias("city"),
        F.col("country").alias("country"),
    )
    ordered = _slice_window().orderBy("event_us", "transaction_id")
    trailing = _slice_window().orderBy("event_us").rangeBetween(-back, 0)
    u = u.withColumn("velocity_count", F.count(F.lit(1)).over(trailing)).withColumn(
        "_prev", F.lag(prev).over(ordered)
    )
    rows = u.where(~F.col("_halo"))

    # Only place and time travel, merged map-side.  Rows without a time are in
    # no slice.
    last = base.where(F.col("_slice").isNotNull()).groupBy("account_id", "_slice").agg(
        F.max_by(prev, F.struct("event_us", "transaction_id")).alias("_last")
    )
    carry = last.select(
        "account_id",
        "_slice",
        F.lag("_last").over(Window.partitionBy("account_id").orderBy("_slice")).alias("_carry"),
    )
    out = rows.join(carry, ["account_id", "_slice"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_carry"))
    )
    return out.select(
        *df.columns,
        "event_us",
        "_slice",
        F.col("velocity_count").cast("bigint").alias("velocity_count"),
        F.col("_prev.lat").alias("prev_lat"),
        F.col("_prev.lon").alias("prev_lon"),
        F.col("_prev.time").alias("prev_time"),
        F.col("_prev.city").alias("prev_city"),
        F.col("_prev.country").alias("prev_country"),
    )


def burst_size(seq: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``burst_size``: the largest ``velocity_count`` of the account's
    rows with time in [t, t + lookback], so every member of a burst, its
    first members included, gets the size of the fullest window holding it.
    Needs ``event_us``, ``_slice`` and ``velocity_count``."""
    width = cfg.slice_s * US
    ahead = cfg.lookback_s * US
    near_start = F.col("event_us") < F.col("_slice") * F.lit(width) + F.lit(ahead)
    slices = F.when(near_start, F.array(F.col("_slice"), F.col("_slice") - 1)).otherwise(F.array(F.col("_slice")))
    u = seq.withColumn("_home", F.col("_slice")).withColumn("_slice", F.explode(slices))
    w = _slice_window().orderBy("event_us").rangeBetween(0, ahead)
    u = u.withColumn("burst_size", F.max("velocity_count").over(w))
    return u.where(F.col("_slice") == F.col("_home")).drop("_home")


def trailing_count(seq: DataFrame, name: str, lookback_s: int, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``name``: the account's rows with time in [t - lookback_s, t], for a
    look-back other than the sequence's own, of at most ``cfg.slice_s``.  Needs
    ``event_us`` and ``_slice``."""
    if lookback_s > cfg.slice_s:
        raise ValueError("lookback_s must be at most slice_s")
    back = lookback_s * US
    near_end = F.col("event_us") >= (F.col("_slice") + 1) * F.lit(cfg.slice_s * US) - F.lit(back)
    slices = F.when(near_end, F.array(F.col("_slice"), F.col("_slice") + 1)).otherwise(F.array(F.col("_slice")))
    u = seq.withColumn("_home", F.col("_slice")).withColumn("_slice", F.explode(slices))
    u = u.withColumn(name, F.count(F.lit(1)).over(_slice_window().orderBy("event_us").rangeBetween(-back, 0)))
    return u.where(F.col("_slice") == F.col("_home")).drop("_home")


def unknown_device(seq: DataFrame) -> DataFrame:
    """Add ``is_unknown_device``: the account's first use of the device, on a
    row that is not the account's first.  Needs ``account_sequence`` columns.

    First use within a slice comes from a window on (account, slice,
    device); earlier slices are checked through the distinct
    (account, device, slice) triples, a table no larger than the input.
    """
    first_in_slice = F.row_number().over(
        _slice_window("device_id").orderBy("event_us", "transaction_id")
    ) == 1
    marked = seq.withColumn("_first_here", first_in_slice)
    seen = marked.where(F.col("_first_here")).select("account_id", "device_id", "_slice")
    first_slice = seen.withColumn(
        "_first_slice", F.min("_slice").over(Window.partitionBy("account_id", "device_id"))
    ).where(F.col("_slice") == F.col("_first_slice")).select("account_id", "device_id", "_slice", F.lit(True).alias("_new_device"))
    out = marked.join(first_slice, ["account_id", "device_id", "_slice"], "left")
    flag = F.col("_first_here") & F.coalesce(F.col("_new_device"), F.lit(False)) & F.col("prev_time").isNotNull()
    return out.withColumn("is_unknown_device", flag).drop("_first_here", "_new_device")


def off_hours(df: DataFrame, first_hour: int = 1, last_hour: int = 4, time_col: str = "event_time") -> DataFrame:
    return df.withColumn("is_off_hours", F.coalesce(F.hour(time_col).between(first_hour, last_hour), F.lit(False)))


def episodes(seq: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``episode_start_us``: the start of the run of rows in which each row
    follows the previous one by at most ``lookback_s``.  Needs
    ``account_sequence`` columns.  Starts are carried across slices through
    one row per (account, slice)."""
    gap = cfg.lookback_s * US
    is_start = F.col("prev_time").isNull() | (F.col("event_us") - F.unix_micros("prev_time") > F.lit(gap))
    marked = seq.withColumn("_start", F.when(is_start, F.col("event_us")))
    running = F.max("_start").over(
        _slice_window().orderBy("event_us", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    marked = marked.withColumn("_run", running)
    per_slice = marked.groupBy("account_id", "_slice").agg(F.max("_start").alias("_slice_start"))
    carried = per_slice.select(
        "account_id",
        "_slice",
        F.max("_slice_start")
        .over(Window.partitionBy("account_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    out = marked.join(carried, ["account_id", "_slice"], "left")
    return out.withColumn("episode_start_us", F.coalesce(F.col("_run"), F.col("_carried"))).drop(
        "_start", "_run", "_carried"
    )


def tumbling_counts(df: DataFrame, width_s: int = 600) -> DataFrame:
    """Add ``bucket_start`` and ``bucket_count``: the account's rows in the
    fixed bucket [k·width, (k+1)·width) of epoch time holding the row."""
    w = width_s * US
    out = df.withColumn("_bucket", F.floor(F.unix_micros("event_time") / F.lit(w)).cast("long"))
    out = out.withColumn("bucket_count", F.count(F.lit(1)).over(Window.partitionBy("account_id", "_bucket")).cast("bigint"))
    return out.withColumn("bucket_start", F.timestamp_micros(F.col("_bucket") * F.lit(w))).drop("_bucket")


def _mode(df: DataFrame, key: str, cols: tuple[str, ...], name: str) -> DataFrame:
    """Most frequent value (or tuple) of ``cols`` per ``key``; ties go to the
    smallest value, compared column by column."""
    counts = df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_n"))
    pick = F.min_by(F.struct(*cols), F.struct((-F.col("_n")).alias("_neg"), *cols))
    return counts.groupBy(key).agg(pick.alias(name))


def account_profiles(tx: DataFrame) -> DataFrame:
    """One row per account: home (city, country), usual device, channel and
    currency, the last known place and time, and the row count.  All are
    grouped aggregates, merged map-side before they shuffle."""
    home = _mode(tx, "account_id", ("city", "country"), "_home")
    device = _mode(tx, "account_id", ("device_id",), "_device")
    channel = _mode(tx, "account_id", ("channel",), "_channel")
    currency = _mode(tx, "account_id", ("currency",), "_currency")
    last = tx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.max_by(
            F.struct(
                F.col("latitude").alias("lat"),
                F.col("longitude").alias("lon"),
                F.col("city").alias("city"),
                F.col("event_time").alias("time"),
            ),
            F.struct("event_time", "transaction_id"),
        ).alias("_last"),
    )
    out = last.join(home, "account_id").join(device, "account_id").join(channel, "account_id").join(currency, "account_id")
    return out.select(
        "account_id",
        F.col("transactions").cast("bigint"),
        F.col("_home.city").alias("home_city"),
        F.col("_home.country").alias("home_country"),
        F.col("_device.device_id").alias("device_id"),
        F.col("_channel.channel").alias("channel"),
        F.col("_currency.currency").alias("currency"),
        F.col("_last.lat").alias("last_lat"),
        F.col("_last.lon").alias("last_lon"),
        F.col("_last.city").alias("last_city"),
        F.col("_last.time").alias("last_time"),
    )
