"""Reference SQL (DuckDB) for the jobs over the transaction topic.

Each constant states what a job returns, over a view ``txn_messages`` of the
stored topic, without Spark: the contract checks are written with DuckDB's
JSON functions and the sequence features as plain windows over whole
accounts.  Tests run both and compare the rows.
"""

from __future__ import annotations

from riskline import config
from riskline.plans.gold_sql import KPI_DAILY_SQL, even_div

_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

# Required fields of a transaction message: JSON path and JSON kind.
_REQUIRED = (
    ("$.transaction_id", "text"),
    ("$.account_id", "text"),
    ("$.timestamp", "text"),
    ("$.amount", "number"),
    ("$.currency", "text"),
    ("$.transaction_type", "text"),
    ("$.merchant", "object"),
    ("$.merchant.merchant_id", "text"),
    ("$.merchant.name", "text"),
    ("$.merchant.category", "text"),
    ("$.location", "object"),
    ("$.location.latitude", "number"),
    ("$.location.longitude", "number"),
    ("$.location.city", "text"),
    ("$.location.country", "text"),
    ("$.device", "object"),
    ("$.device.device_id", "text"),
    ("$.device.ip_address", "text"),
    ("$.device.channel", "text"),
)


def _kind(path: str, kind: str) -> str:
    t = f"json_type(j, '{path}')"
    if kind == "text":
        return f"coalesce({t} = 'VARCHAR', false)"
    if kind == "number":
        return f"coalesce({t} IN {_NUMBER}, false)"
    return f"coalesce({t} = 'OBJECT', false)"


def _optional(path: str, json_type: str) -> str:
    """Absent, JSON null, or of the given DuckDB JSON type."""
    return f"coalesce(json_type(j, '{path}') IN ('NULL', '{json_type}'), true)"


def _listed(col: str, values: tuple[str, ...]) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


_TYPED = "\n      AND ".join(
    [_kind(p, k) for p, k in _REQUIRED]
    + [
        _optional("$.simulation_metadata", "OBJECT"),
        "(coalesce(json_type(j, '$.simulation_metadata') <> 'OBJECT', true) OR ("
        + _optional("$.simulation_metadata.is_simulated_fraud", "BOOLEAN")
        + " AND "
        + _optional("$.simulation_metadata.anomaly_type", "VARCHAR")
        + "))",
    ]
)

def _valid_rows(texts: str) -> str:
    """The rows of ``texts`` (msg_offset, broker_ts, txt) that pass the
    contract, with its typed fields and event time."""
    return f"""
WITH texts AS (
  {texts}
), docs AS (
  SELECT msg_offset, broker_ts, TRY_CAST(txt AS JSON) AS j FROM texts
), typed AS (
  SELECT * FROM docs
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND {_TYPED}
), flat AS (
  SELECT msg_offset, broker_ts,
         j->>'$.transaction_id' AS transaction_id,
         j->>'$.account_id' AS account_id,
         j->>'$.timestamp' AS ts_text,
         CAST(j->'$.amount' AS DOUBLE) AS amount,
         j->>'$.currency' AS currency,
         j->>'$.transaction_type' AS transaction_type,
         j->>'$.merchant.merchant_id' AS merchant_id,
         j->>'$.merchant.name' AS merchant_name,
         j->>'$.merchant.category' AS category,
         CAST(j->'$.location.latitude' AS DOUBLE) AS latitude,
         CAST(j->'$.location.longitude' AS DOUBLE) AS longitude,
         j->>'$.location.city' AS city,
         j->>'$.location.country' AS country,
         j->>'$.device.device_id' AS device_id,
         j->>'$.device.ip_address' AS ip_address,
         j->>'$.device.channel' AS channel,
         CASE WHEN json_type(j, '$.simulation_metadata.is_simulated_fraud') = 'BOOLEAN'
              THEN CAST(j->'$.simulation_metadata.is_simulated_fraud' AS BOOLEAN) END AS is_simulated_fraud,
         CASE WHEN json_type(j, '$.simulation_metadata.anomaly_type') = 'VARCHAR'
              THEN j->>'$.simulation_metadata.anomaly_type' END AS anomaly_type,
         coalesce(json_type(j, '$.simulation_metadata') = 'OBJECT', false) AS has_labels
  FROM typed
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
              THEN timezone('UTC', TRY_CAST(ts_text AS TIMESTAMPTZ)) END AS event_time
  FROM flat
)
SELECT * EXCLUDE (ts_text) FROM timed
WHERE regexp_full_match(transaction_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
  AND regexp_full_match(account_id, 'ACC-[0-9]{{4,8}}')
  AND event_time IS NOT NULL
  AND isfinite(amount) AND amount >= 0.01 AND amount < 1e10
  AND latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180
  AND length(country) = 2
  AND {_listed("currency", config.CURRENCIES)}
  AND {_listed("transaction_type", config.TRANSACTION_TYPES)}
  AND {_listed("category", config.CATEGORIES)}
  AND {_listed("channel", config.CHANNELS)}
  AND (anomaly_type IS NULL OR {_listed("anomaly_type", config.ANOMALY_TYPES)})
"""


# message texts of the topic and of the raw archive, in the shape _valid_rows reads
_TOPIC_TEXTS = "SELECT msg_offset, broker_ts, TRY(decode(msg_value)) AS txt FROM txn_messages"
_ARCHIVE_TEXTS = "SELECT line_no AS msg_offset, CAST(NULL AS TIMESTAMPTZ) AS broker_ts, line AS txt FROM archive_lines"
_VALID_ROWS = _valid_rows(_TOPIC_TEXTS)

VALID_MESSAGES_SQL = f"""
SELECT msg_offset, transaction_id, account_id, event_time, amount, currency, transaction_type,
       merchant_id, merchant_name, category, latitude, longitude, city, country,
       device_id, ip_address, channel, is_simulated_fraud, anomaly_type
FROM ({_VALID_ROWS})
"""

_FIRST_DELIVERIES = f"""
WITH valid AS ({_VALID_ROWS}),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) AS delivery,
         count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM valid
)
SELECT * EXCLUDE (delivery) FROM ranked WHERE delivery = 1
"""

DEDUP_TRANSACTIONS_SQL = f"""
SELECT transaction_id, msg_offset, account_id, event_time, amount, category, city, copies
FROM ({_FIRST_DELIVERIES})
"""

PREVIOUS_LOCATION_SQL = f"""
SELECT transaction_id, account_id, event_time,
       lag(latitude) OVER w AS prev_lat,
       lag(longitude) OVER w AS prev_lon,
       lag(event_time) OVER w AS prev_time
FROM ({_FIRST_DELIVERIES})
WINDOW w AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
"""

VELOCITY_TRAILING_SQL = f"""
SELECT transaction_id, account_id, event_time,
       count(*) OVER (PARTITION BY account_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS velocity_count
FROM ({_FIRST_DELIVERIES})
"""

_PREVIOUS = f"""
SELECT *,
       lag(latitude) OVER w AS plat,
       lag(longitude) OVER w AS plon,
       lag(event_time) OVER w AS ptime,
       lag(city) OVER w AS pcity,
       lag(country) OVER w AS pcountry
FROM ({_FIRST_DELIVERIES})
WINDOW w AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
"""


def legs_sql(previous: str) -> str:
    """Distance, gap and speed from the previous place (plat, plon, ptime)."""
    return f"""
WITH prev AS ({previous}
), halves AS (
  SELECT *,
         pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2) AS a,
         abs(epoch_us(event_time) - epoch_us(ptime)) / 1e6 AS raw_gap
  FROM prev
), legs AS (
  SELECT *,
         CASE WHEN ptime IS NULL THEN 0.0
              ELSE 2 * 6371.0 * atan2(sqrt(a), sqrt(greatest(0.0, 1 - a))) END AS distance_km,
         CASE WHEN raw_gap = 0 THEN 1.0 ELSE raw_gap END AS gap_s
  FROM halves
)
SELECT *, CASE WHEN ptime IS NULL THEN 0.0 ELSE distance_km / gap_s * 3600 END AS speed_kmh
FROM legs
"""


_LEGS = legs_sql(_PREVIOUS)

LEG_DISTANCE_SQL = f"""
SELECT transaction_id, account_id, distance_km, gap_s, speed_kmh FROM ({_LEGS})
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT transaction_id, account_id, distance_km, speed_kmh,
       speed_kmh > 800 AND distance_km > 150 AS is_impossible_travel
FROM ({_LEGS})
"""

BURST_MEMBERSHIP_SQL = f"""
WITH counted AS ({VELOCITY_TRAILING_SQL})
SELECT transaction_id, account_id, velocity_count,
       max(velocity_count) OVER (PARTITION BY account_id ORDER BY event_time
                                 RANGE BETWEEN CURRENT ROW AND INTERVAL 600 SECONDS FOLLOWING) AS burst_size
FROM counted
"""

UNKNOWN_DEVICE_SQL = f"""
WITH ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY account_id ORDER BY event_time, transaction_id) AS n,
         row_number() OVER (PARTITION BY account_id, device_id ORDER BY event_time, transaction_id) AS n_device
  FROM ({_FIRST_DELIVERIES})
)
SELECT transaction_id, account_id, device_id, n > 1 AND n_device = 1 AS is_unknown_device
FROM ordered
"""

# The live rule scale: impossible travel 60, more than 3 transactions in the
# trailing ten minutes 40, an amount of at least 800 20; fraud above 80.
def scored_sql(legs: str, counts: str) -> str:
    """Scored history rows from legs and from ``velocity_count`` per id."""
    return f"""
WITH legs AS ({legs}),
counted AS ({counts}
), rules AS (
  SELECT legs.*, counted.velocity_count,
         coalesce(speed_kmh > 800 AND distance_km > 150, false) AS r_travel,
         counted.velocity_count > 3 AS r_burst,
         amount >= 800.0 AS r_amount
  FROM legs JOIN counted USING (transaction_id)
), scored AS (
  SELECT *,
         CAST(least(100, 60 * CAST(r_travel AS INT) + 40 * CAST(r_burst AS INT) + 20 * CAST(r_amount AS INT)) AS INT) AS risk_score
  FROM rules
)
SELECT transaction_id, account_id,
       date_trunc('millisecond', event_time) AS "timestamp",
       CAST(CAST(amount AS VARCHAR) AS DECIMAL(12, 2)) AS amount,
       currency, merchant_id, category AS merchant_category, latitude, longitude, city, country, device_id,
       velocity_count, risk_score,
       CAST(risk_score > 80 AS INT) AS is_fraud,
       list_filter([CASE WHEN r_travel THEN 'IMPOSSIBLE_TRAVEL_DETECTED' END,
                    CASE WHEN r_burst THEN 'HIGH_VELOCITY_BURST(' || velocity_count || '_tx_in_10m)' END,
                    CASE WHEN r_amount THEN 'HIGH_TRANSACTION_AMOUNT' END], lambda x: x IS NOT NULL) AS reasons,
       has_labels, is_simulated_fraud, anomaly_type
FROM scored
"""


_SCORED = scored_sql(_LEGS, VELOCITY_TRAILING_SQL)

BATCH_SCORING_SQL = f"""
SELECT * EXCLUDE (has_labels, is_simulated_fraud, anomaly_type) FROM ({_SCORED})
"""

TO_ALERTS_SQL = f"""
WITH flagged AS (SELECT *, md5(transaction_id) AS h FROM ({_SCORED}) WHERE is_fraud = 1)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS alert_id,
       transaction_id, account_id, "timestamp", amount, risk_score, reasons, latitude, longitude, city, country
FROM flagged
"""

DAILY_KPI_FROM_STREAM_SQL = f"""
WITH txn_history AS ({BATCH_SCORING_SQL})
{KPI_DAILY_SQL}
"""

_COUNTS = """
count(*) FILTER (WHERE is_fraud = 1 AND label) AS tp,
count(*) FILTER (WHERE is_fraud = 1 AND NOT label) AS fp,
count(*) FILTER (WHERE is_fraud = 0 AND label) AS fn,
count(*) FILTER (WHERE is_fraud = 0 AND NOT label) AS tn
"""

LABEL_EVALUATION_SQL = f"""
WITH labelled AS (
  SELECT is_fraud, coalesce(is_simulated_fraud, false) AS label, coalesce(anomaly_type, 'NONE') AS anomaly_type
  FROM ({_SCORED}) WHERE has_labels
), counts AS (
  SELECT anomaly_type, {_COUNTS} FROM labelled GROUP BY anomaly_type
  UNION ALL
  SELECT NULL, {_COUNTS} FROM labelled
)
SELECT anomaly_type, tp, fp, fn, tn,
       {even_div("tp", "tp + fp", 4)} AS precision,
       {even_div("tp", "tp + fn", 4)} AS recall
FROM counts
"""

VELOCITY_TUMBLING_SQL = f"""
WITH counted AS ({VELOCITY_TRAILING_SQL}),
bucketed AS (
  SELECT *, epoch_us(event_time) // 600000000 AS bucket FROM counted
)
SELECT transaction_id, account_id,
       make_timestamp(bucket * 600000000) AS bucket_start,
       count(*) OVER (PARTITION BY account_id, bucket) AS bucket_count,
       velocity_count,
       velocity_count > 3 AND count(*) OVER (PARTITION BY account_id, bucket) <= 3 AS missed_by_tumbling
FROM bucketed
"""

MIDNIGHT_CASHOUT_SQL = f"""
WITH tx AS (SELECT *, hour(event_time) BETWEEN 1 AND 4 AS is_off_hours FROM ({_FIRST_DELIVERIES}))
SELECT transaction_id, account_id, event_time, is_off_hours,
       is_off_hours AND category = 'CASH_ADVANCE' AND amount >= 800 AS is_cashout
FROM tx
"""

THRESHOLD_SWEEP_SQL = f"""
WITH labelled AS (
  SELECT risk_score, coalesce(is_simulated_fraud, false) AS label FROM ({_SCORED}) WHERE has_labels
), counts AS (
  SELECT CAST(t AS INT) AS threshold,
         count(*) FILTER (WHERE risk_score > t) AS flagged,
         count(*) FILTER (WHERE risk_score > t AND label) AS tp,
         count(*) FILTER (WHERE label) AS positives
  FROM labelled, range(0, 101, 10) AS r(t)
  GROUP BY t
)
SELECT threshold, flagged, tp,
       {even_div("tp", "flagged", 4)} AS precision,
       {even_div("tp", "positives", 4)} AS recall
FROM counts
"""

TRAVEL_LEGS_REPORT_SQL = f"""
SELECT transaction_id, account_id, pcity AS from_city, pcountry AS from_country,
       city AS to_city, country AS to_country, ptime AS prev_time, event_time,
       distance_km, speed_kmh, amount
FROM ({_LEGS})
WHERE speed_kmh > 800 AND distance_km > 150
"""

TRAVEL_ROUTE_HOTSPOTS_SQL = f"""
SELECT from_country, from_city, to_country, to_city,
       count(*) AS legs, count(DISTINCT account_id) AS accounts,
       sum(amount) AS amount, max(speed_kmh) AS max_speed_kmh
FROM ({TRAVEL_LEGS_REPORT_SQL})
GROUP BY ALL
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH stats AS (
  SELECT *,
         count(*) OVER a AS n,
         avg(amount) OVER a AS account_mean,
         stddev_pop(amount) OVER a AS account_std
  FROM ({_FIRST_DELIVERIES})
  WINDOW a AS (PARTITION BY account_id)
)
SELECT transaction_id, account_id, amount, account_mean, account_std,
       (amount - account_mean) / account_std AS z
FROM stats
WHERE n >= 10 AND account_std > 0 AND amount > account_mean + 3 * account_std
"""

BURST_EPISODES_SQL = f"""
WITH ordered AS (
  SELECT *,
         count(*) OVER (PARTITION BY account_id ORDER BY event_time
                        RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS velocity_count,
         lag(event_time) OVER w AS ptime
  FROM ({_FIRST_DELIVERIES})
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
), marked AS (
  SELECT *,
         CASE WHEN ptime IS NULL OR epoch_us(event_time) - epoch_us(ptime) > 600000000 THEN 1 ELSE 0 END AS starts
  FROM ordered
), numbered AS (
  SELECT *,
         sum(starts) OVER (PARTITION BY account_id ORDER BY event_time, transaction_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM marked
)
SELECT account_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS transactions, sum(amount) AS amount, max(velocity_count) AS max_velocity,
       count(DISTINCT city) AS cities
FROM numbered
GROUP BY account_id, episode
HAVING count(*) >= 4
"""

# The historical pattern scale: travel 70 (+20 high amount, +10 new device),
# a burst of n > 3 gives 50 + 7n (+20 high amount), an off-hours cash
# advance 90, a high amount alone 20; capped at 100, fraud above 80.
def pattern_sql(legs: str) -> str:
    """Pattern scores of the given legs."""
    return f"""
WITH legs AS ({legs}),
counted AS (
  SELECT *,
         count(*) OVER (PARTITION BY account_id ORDER BY event_time
                        RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS velocity_count,
         row_number() OVER (PARTITION BY account_id ORDER BY event_time, transaction_id) AS n_account,
         row_number() OVER (PARTITION BY account_id, device_id ORDER BY event_time, transaction_id) AS n_device
  FROM legs
), bursts AS (
  SELECT *,
         max(velocity_count) OVER (PARTITION BY account_id ORDER BY event_time
                                   RANGE BETWEEN CURRENT ROW AND INTERVAL 600 SECONDS FOLLOWING) AS burst_size
  FROM counted
), flags AS (
  SELECT *,
         coalesce(speed_kmh > 800 AND distance_km > 150, false) AS travel,
         amount >= 800 AS high,
         n_account > 1 AND n_device = 1 AS new_device,
         hour(event_time) BETWEEN 1 AND 4 AND category = 'CASH_ADVANCE' AND amount >= 800 AS cashout
  FROM bursts
), scored AS (
  SELECT *,
         least(100, greatest(
           CASE WHEN travel THEN 70 + 20 * CAST(high AS INT) + 10 * CAST(new_device AS INT) ELSE 0 END,
           CASE WHEN burst_size > 3 THEN 50 + 7 * burst_size + 20 * CAST(high AS INT) ELSE 0 END,
           CASE WHEN cashout THEN 90 ELSE 0 END,
           CASE WHEN high THEN 20 ELSE 0 END)) AS score
  FROM flags
)
SELECT transaction_id, account_id,
       CAST(score AS INT) AS pattern_score,
       CAST(score > 80 AS INT) AS is_fraud,
       list_filter([CASE WHEN travel THEN 'IMPOSSIBLE_TRAVEL_DETECTED' END,
                    CASE WHEN burst_size > 3 THEN 'HIGH_VELOCITY_BURST(' || burst_size || '_tx_in_10m)' END,
                    CASE WHEN high THEN 'HIGH_TRANSACTION_AMOUNT' END,
                    CASE WHEN travel AND new_device THEN 'UNKNOWN_DEVICE_ID' END,
                    CASE WHEN cashout THEN 'UNUSUAL_OFF_HOURS_ACTIVITY' END,
                    CASE WHEN cashout THEN 'SUSPICIOUS_ATM_WITHDRAWAL' END], lambda x: x IS NOT NULL) AS reasons
FROM scored
"""


PATTERN_SCORE_SQL = pattern_sql(_LEGS)


def _most_frequent(cols: str) -> str:
    """Per account, the most frequent value of ``cols``; ties to the smallest."""
    return f"""
  SELECT * FROM (
    SELECT account_id, {cols},
           row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, {cols}) AS pick
    FROM tx GROUP BY account_id, {cols}
  ) WHERE pick = 1"""


ACCOUNT_PROFILES_SQL = f"""
WITH tx AS ({_FIRST_DELIVERIES}),
home AS ({_most_frequent("city, country")}),
device AS ({_most_frequent("device_id")}),
channel AS ({_most_frequent("channel")}),
currency AS ({_most_frequent("currency")}),
latest AS (
  SELECT * FROM (
    SELECT account_id, latitude, longitude, city, event_time,
           count(*) OVER (PARTITION BY account_id) AS transactions,
           row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, transaction_id DESC) AS pick
    FROM tx
  ) WHERE pick = 1
)
SELECT latest.account_id, latest.transactions,
       home.city AS home_city, home.country AS home_country,
       device.device_id, channel.channel, currency.currency,
       latest.latitude AS last_lat, latest.longitude AS last_lon, latest.city AS last_city,
       latest.event_time AS last_time
FROM latest
JOIN home USING (account_id)
JOIN device USING (account_id)
JOIN channel USING (account_id)
JOIN currency USING (account_id)
"""

ACCOUNT_ORDER_AUDIT_SQL = f"""
WITH sent AS (
  SELECT f.*, msg_key, topic_partition FROM ({_FIRST_DELIVERIES}) f JOIN txn_messages USING (msg_offset)
), overtaken AS (
  SELECT t.transaction_id, bool_or(e.topic_partition = t.topic_partition) AS within,
         max(epoch_us(e.event_time) - epoch_us(t.event_time)) AS lead_us
  FROM sent t JOIN sent e ON e.account_id = t.account_id AND e.msg_offset < t.msg_offset AND e.event_time > t.event_time
  GROUP BY ALL
)
SELECT account_id, count(*) AS transactions,
       count(*) FILTER (WHERE msg_key IS DISTINCT FROM encode(account_id)) AS wrong_keys,
       count(DISTINCT topic_partition) AS partitions,
       count(*) FILTER (WHERE within) AS overtaken_within,
       count(*) FILTER (WHERE NOT within) AS overtaken_across,
       coalesce(max(lead_us), 0) / 1e6 AS max_overtaken_s
FROM sent LEFT JOIN overtaken USING (transaction_id)
GROUP BY account_id
"""

INGEST_LAG_BY_HOUR_SQL = f"""
WITH d AS (
  SELECT timezone('UTC', date_trunc('hour', broker_ts)) AS arrival_hour,
         (epoch_us(broker_ts) - epoch_us(event_time)) / 1000000.0 AS delay
  FROM ({_VALID_ROWS})
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY arrival_hour ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY arrival_hour) AS n
  FROM d
)
SELECT arrival_hour, count(*) AS messages,
       min(delay) FILTER (WHERE rn * 100 >= 50 * n) AS p50_delay_s,
       min(delay) FILTER (WHERE rn * 100 >= 99 * n) AS p99_delay_s,
       max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 600) AS late_10m,
       count(*) FILTER (WHERE delay < 0) AS ahead
FROM r GROUP BY arrival_hour
"""

VELOCITY_PER_BATCH_SQL = f"""
WITH v AS (
  SELECT msg_offset, timezone('UTC', date_trunc('minute', broker_ts)) AS batch_minute, account_id
  FROM ({_VALID_ROWS})
)
SELECT msg_offset, batch_minute, account_id,
       count(*) OVER (PARTITION BY batch_minute, account_id) AS velocity_count
FROM v
"""

ARCHIVE_TOPIC_RECONCILIATION_SQL = f"""
WITH span AS (
  SELECT (SELECT timezone('UTC', min(broker_ts)) FROM txn_messages) AS lo,
         (SELECT max(make_timestamp(year, month, day, hour, 0, 0.0)) FROM archive_lines) + INTERVAL 1 HOUR AS hi
), t AS (
  SELECT transaction_id, count(*) AS n, min(event_time) AS first_time
  FROM ({_VALID_ROWS}) v, span
  WHERE v.event_time >= span.lo AND v.event_time < span.hi
  GROUP BY transaction_id
), a AS (
  SELECT transaction_id, count(*) AS n, min(event_time) AS first_time
  FROM ({_valid_rows(_ARCHIVE_TEXTS)}) v, span
  WHERE v.event_time >= span.lo AND v.event_time < span.hi
  GROUP BY transaction_id
), j AS (
  SELECT CAST(coalesce(t.first_time, a.first_time) AS DATE) AS event_date, t.n AS nt, a.n AS na
  FROM t FULL OUTER JOIN a ON t.transaction_id = a.transaction_id
)
SELECT event_date,
       count(*) FILTER (WHERE nt IS NOT NULL AND na IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE na IS NULL) AS only_topic,
       count(*) FILTER (WHERE nt IS NULL) AS only_archive,
       coalesce(sum(nt - 1), 0) AS topic_copies,
       coalesce(sum(na - 1), 0) AS archive_copies
FROM j GROUP BY event_date
"""

WITH_EVENT_TIME_SQL = """
WITH docs AS (
  SELECT msg_offset, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS j FROM txn_messages
), stamped AS (
  SELECT msg_offset, j->>'$.timestamp' AS timestamp_text
  FROM docs
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.timestamp') = 'VARCHAR', false)
)
SELECT msg_offset, timestamp_text,
       CASE WHEN regexp_full_match(timestamp_text,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN timezone('UTC', TRY_CAST(timestamp_text AS TIMESTAMPTZ)) END AS event_time,
       regexp_matches(timestamp_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') AS has_offset
FROM stamped
"""

ORACLES = {
    "validate_contract": VALID_MESSAGES_SQL,
    "dedup_transactions": DEDUP_TRANSACTIONS_SQL,
    "previous_location": PREVIOUS_LOCATION_SQL,
    "velocity_trailing": VELOCITY_TRAILING_SQL,
    "leg_distance": LEG_DISTANCE_SQL,
    "impossible_travel": IMPOSSIBLE_TRAVEL_SQL,
    "burst_membership": BURST_MEMBERSHIP_SQL,
    "unknown_device": UNKNOWN_DEVICE_SQL,
    "batch_scoring": BATCH_SCORING_SQL,
    "to_alerts": TO_ALERTS_SQL,
    "daily_kpi_from_stream": DAILY_KPI_FROM_STREAM_SQL,
    "label_evaluation": LABEL_EVALUATION_SQL,
    "velocity_tumbling": VELOCITY_TUMBLING_SQL,
    "midnight_cashout": MIDNIGHT_CASHOUT_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "travel_legs_report": TRAVEL_LEGS_REPORT_SQL,
    "travel_route_hotspots": TRAVEL_ROUTE_HOTSPOTS_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "burst_episodes": BURST_EPISODES_SQL,
    "pattern_score": PATTERN_SCORE_SQL,
    "account_profiles": ACCOUNT_PROFILES_SQL,
    "with_event_time": WITH_EVENT_TIME_SQL,
    "account_order_audit": ACCOUNT_ORDER_AUDIT_SQL,
    "ingest_lag_by_hour": INGEST_LAG_BY_HOUR_SQL,
    "velocity_per_batch": VELOCITY_PER_BATCH_SQL,
    "archive_topic_reconciliation": ARCHIVE_TOPIC_RECONCILIATION_SQL,
}
