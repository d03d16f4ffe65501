"""Reference SQL (DuckDB) for the streams over the topic, written as plain
queries over all messages."""

from __future__ import annotations

from riskline.plans.topic_sql import BATCH_SCORING_SQL, _VALID_ROWS, legs_sql, scored_sql

# Each message with its arrival minute and the latest event time of all
# earlier arrival minutes, minus five minutes.
_MARKED = f"""
WITH valid AS (SELECT *, date_trunc('minute', timezone('UTC', broker_ts)) AS batch_minute FROM ({_VALID_ROWS})),
minutes AS (SELECT batch_minute, max(event_time) AS latest FROM valid GROUP BY 1),
marks AS (
  SELECT batch_minute,
         max(latest) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTES AS watermark
  FROM minutes
)
SELECT * FROM valid JOIN marks USING (batch_minute)
"""

MINUTE_SERIES_SQL = f"""
SELECT date_trunc('minute', event_time) AS time_minute,
       count(*) AS transactions,
       CAST(sum(CAST(amount AS DECIMAL(20, 6))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE amount >= 800) AS high_amount
FROM ({_MARKED})
WHERE watermark IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > watermark
GROUP BY 1
"""

_KEPT = f"""
SELECT * FROM ({_MARKED}) WHERE watermark IS NULL OR event_time >= watermark
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
"""

ON_TIME_DELIVERIES_SQL = f"SELECT transaction_id, msg_offset, account_id, event_time, amount FROM ({_KEPT})"

ACCOUNT_STATE_SQL = f"""
WITH kept AS ({_KEPT}),
final AS (SELECT max(event_time) - INTERVAL 15 MINUTES AS since FROM ({_VALID_ROWS})),
last AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, transaction_id DESC) = 1),
recent AS (
  SELECT account_id, list(transaction_id ORDER BY event_time, transaction_id) AS ids
  FROM kept, final WHERE event_time >= since GROUP BY account_id
)
SELECT account_id, transaction_id AS last_transaction_id, event_time AS last_time, latitude AS last_lat,
       longitude AS last_lon, city AS last_city, coalesce(ids, []) AS recent_transaction_ids
FROM last LEFT JOIN recent USING (account_id)
"""

# What the account had sent by the arrival minute of each kept transaction.
_SEEN = """
SELECT {columns}
FROM kept k {kind} JOIN kept e
  ON e.account_id = k.account_id AND e.batch_minute <= k.batch_minute AND {earlier}
GROUP BY ALL
"""
_ARRIVAL_PREVIOUS = f"""
SELECT * EXCLUDE (p), p.latitude AS plat, p.longitude AS plon, p.event_time AS ptime
FROM ({_SEEN.format(
    columns="k.*, max_by(e, (e.event_time, e.transaction_id)) AS p",
    kind="LEFT",
    earlier="(e.event_time, e.transaction_id) < (k.event_time, k.transaction_id)",
)})
"""
_ARRIVAL_COUNTS = _SEEN.format(
    columns="k.transaction_id, count(*) AS velocity_count",
    kind="",
    earlier="e.event_time BETWEEN k.event_time - INTERVAL 10 MINUTES AND k.event_time",
)

SCORE_DRIFT_SQL = f"""
WITH kept AS MATERIALIZED ({_KEPT}),
stream AS ({scored_sql(legs_sql(_ARRIVAL_PREVIOUS), _ARRIVAL_COUNTS)}),
batch AS ({BATCH_SCORING_SQL})
SELECT b.transaction_id, b.account_id, b."timestamp",
       s.transaction_id IS NULL AS dropped_late,
       b.is_fraud <> coalesce(s.is_fraud, 0) AS flag_differs,
       b.risk_score AS batch_score, s.risk_score AS stream_score,
       b.is_fraud AS batch_is_fraud, s.is_fraud AS stream_is_fraud,
       b.reasons AS batch_reasons, s.reasons AS stream_reasons
FROM batch b LEFT JOIN stream s USING (transaction_id)
WHERE s.transaction_id IS NULL OR (b.risk_score, b.is_fraud, b.reasons) IS DISTINCT FROM (s.risk_score, s.is_fraud, s.reasons)
"""
