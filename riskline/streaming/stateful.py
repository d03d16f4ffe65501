"""The documented live job: scoring with per-account state across
micro-batches.

State per account holds the time and place of its events within the
trailing lookback plus the allowed delay, and of the one before, so impossible travel and bursts are seen
across batch boundaries.  The state function only computes the two
sequence features; the rules then run as column expressions.  An account
idle for longer than the longest possible impossible leg (Earth's half
circumference at the speed limit) expires, which cannot change a flag.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskline.config import DEFAULT_RULES, EARTH_RADIUS_KM, RuleConfig
from riskline.operators.scoring import with_legs, with_rule_score

FEATURES = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("prev_lat", DoubleType()),
        StructField("prev_lon", DoubleType()),
        StructField("prev_time", TimestampType()),
        StructField("velocity_count", LongType()),
    ]
)
STATE = StructType(
    [
        StructField("us", ArrayType(LongType())),
        StructField("lat", ArrayType(DoubleType())),
        StructField("lon", ArrayType(DoubleType())),
    ]
)


def idle_expiry_s(cfg: RuleConfig = DEFAULT_RULES) -> int:
    """Seconds after which no leg from the last event can be impossible."""
    half_circumference = math.pi * EARTH_RADIUS_KM
    return int(math.ceil(half_circumference / cfg.max_speed_kmh * 3600)) + 3600


def _features(cfg: RuleConfig, delay_us: int):
    back = cfg.lookback_s * 1_000_000
    expiry_ms = idle_expiry_s(cfg) * 1000

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        df = pd.concat(list(pdfs), ignore_index=True)
        if df.empty:
            return
        us = pd.to_datetime(df["event_time"], utc=True).dt.tz_convert(None).to_numpy().astype("datetime64[us]").astype("int64")
        df = df.assign(_us=us).sort_values(["_us", "transaction_id"], kind="stable").reset_index(drop=True)
        held = state.get if state.exists else ([], [], [])
        kept = len(held[0])
        times = np.concatenate([np.asarray(held[0], "int64"), df["_us"].to_numpy()])
        lat = np.concatenate([np.asarray(held[1], "float64"), df["latitude"].to_numpy("float64")])
        lon = np.concatenate([np.asarray(held[2], "float64"), df["longitude"].to_numpy("float64")])
        # Events of earlier batches and of this one in event-time order, so a
        # row that arrives late gets the event before it, not a later one.
        order = np.argsort(times, kind="stable")
        times, lat, lon = times[order], lat[order], lon[order]
        at = np.flatnonzero(order >= kept)
        at = at[np.argsort(order[at])]
        own = times[at]
        before = np.maximum(at - 1, 0)
        previous = lambda values: np.where(at > 0, values[before].astype("float64"), np.nan)
        counts = np.searchsorted(times, own, side="right") - np.searchsorted(times, own - back, side="left")
        out = df[["msg_offset", "transaction_id", "account_id", "event_time", "amount", "latitude", "longitude"]].assign(
            prev_lat=previous(lat),
            prev_lon=previous(lon),
            prev_time=pd.to_datetime(previous(times), unit="us", utc=True),
            velocity_count=counts.astype("int64"),
        )
        # A row may still arrive `delay` late and then needs the lookback
        # before it, and the last event before that.
        first = max(0, int(np.searchsorted(times, times[-1] - back - delay_us)) - 1)
        state.update((times[first:].tolist(), lat[first:].tolist(), lon[first:].tolist()))
        # A late row can find the watermark past its account's expiry already.
        state.setTimeoutTimestamp(max(int(times[-1]) // 1000 + expiry_ms, state.getCurrentWatermarkMs() + 1))
        yield out

    return step


def stateful_features(valid: DataFrame, delay: str = "5 minutes", cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Sequence features kept across micro-batches, keyed by account."""
    cols = [f.name for f in FEATURES.fields if not f.name.startswith("prev_") and f.name != "velocity_count"]
    src = valid.withWatermark("event_time", delay).select(*cols)
    return src.groupBy("account_id").applyInPandasWithState(
        _features(cfg, pd.Timedelta(delay).value // 1000), FEATURES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def stateful_scores(valid: DataFrame, delay: str = "5 minutes", cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Rows scored with the live rules on state-carried features."""
    s = with_rule_score(with_legs(stateful_features(valid, delay, cfg)), cfg)
    return s.select(
        "msg_offset",
        "transaction_id",
        "account_id",
        F.date_trunc("millisecond", "event_time").alias("timestamp"),
        F.col("amount").try_cast("decimal(12,2)").alias("amount"),
        "latitude",
        "longitude",
        "prev_time",
        "distance_km",
        "speed_kmh",
        "velocity_count",
        "risk_score",
        "is_fraud",
        "reasons",
    )


ARRIVAL_STATE = StructType([*STATE.fields, StructField("ids", ArrayType(StringType()))])
ARRIVAL_COLUMNS = ("transaction_id", "us", "amount", "latitude", "longitude", "minute", "mark")
ARRIVAL_FEATURES = (
    "transaction_id string, us bigint, amount double, latitude double, longitude double, "
    "prev_lat double, prev_lon double, prev_us double, velocity_count bigint"
)
NO_WATERMARK = -(2**62)  # before any event


def _by_arrival(back_us: int):
    """Sequence features of one account, minute by minute of arrival.  Times
    are microseconds, and all minutes of a batch leave in one frame."""

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        columns = {c: [] for c in ARRIVAL_COLUMNS}
        for df in pdfs:
            for c, values in columns.items():
                values += df[c].tolist()
        us, lat, lon, ids = state.get if state.exists else ([], [], [], [])
        seen = sorted(zip(us, ids, lat, lon))
        rows = list(zip(*[columns[c] for c in ("us", "transaction_id", "latitude", "longitude")]))
        minutes, marks = columns.pop("minute"), columns.pop("mark")
        before, counts = [(np.nan, np.nan, np.nan)] * len(rows), [0] * len(rows)
        for _, arrived in groupby(sorted(range(len(rows)), key=minutes.__getitem__), minutes.__getitem__):
            own = list(arrived)
            seen += [rows[i] for i in own]
            seen.sort()
            for i in own:
                at, time = bisect_left(seen, rows[i]), rows[i][0]
                if at:
                    before[i] = (seen[at - 1][2], seen[at - 1][3], float(seen[at - 1][0]))
                counts[i] = bisect_left(seen, (time + 1,)) - bisect_left(seen, (time - back_us,))
            # Rows to come lie at or after the watermark; they need the
            # lookback before it and the last event before that.
            del seen[: max(0, bisect_left(seen, (marks[own[0]] - back_us,)) - 1)]
        us, ids, lat, lon = map(list, zip(*seen))
        state.update((us, lat, lon, ids))
        previous = dict(zip(("prev_lat", "prev_lon", "prev_us"), zip(*before)))
        yield pd.DataFrame(columns | previous | {"velocity_count": counts})

    return step


def arrival_scores(kept: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Score each transaction when it arrives, knowing only the account's
    transactions of its own and earlier arrival minutes.

    ``kept`` is a stream of :func:`riskline.streaming.arrivals.kept_stream`,
    in which ids are unique.  State per account reaches back from the
    watermark by the lookback, and one transaction further; it doesn't expire.
    """
    times = {
        "us": F.unix_micros("event_time"),
        "minute": F.unix_micros("batch_minute"),
        "mark": F.coalesce(F.unix_micros("watermark"), F.lit(NO_WATERMARK)),
    }
    rows = kept.withColumns(times).select("account_id", *ARRIVAL_COLUMNS)
    features = rows.groupBy("account_id").applyInPandasWithState(
        _by_arrival(cfg.lookback_s * 1_000_000), ARRIVAL_FEATURES, ARRIVAL_STATE, "append", GroupStateTimeout.NoTimeout
    )
    features = features.withColumns(
        {"event_time": F.timestamp_micros("us"), "prev_time": F.timestamp_micros(F.col("prev_us").cast("bigint"))}
    )
    return with_rule_score(with_legs(features), cfg).select("transaction_id", "risk_score", "is_fraud", "reasons")
