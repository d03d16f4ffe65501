"""Reference SQL (DuckDB) for the jobs over archive and topic together, with
plain windows over whole accounts."""

from __future__ import annotations

from riskline.plans.gold_sql import KPI_DAILY_SQL, even_div
from riskline.plans.topic_sql import _TOPIC_TEXTS, _valid_rows, legs_sql, pattern_sql, scored_sql

_LINES = """SELECT row_number() OVER (ORDER BY make_timestamp(year, month, day, hour, 0, 0), archive_file, line_no) AS msg_offset,
  CAST(NULL AS TIMESTAMPTZ) AS broker_ts, line AS txt FROM archive_lines"""
_ALL = f"""
WITH both_sources AS (
  SELECT *, 0 AS source FROM ({_valid_rows(_TOPIC_TEXTS)})
  UNION ALL BY NAME
  SELECT *, 1 AS source FROM ({_valid_rows(_LINES)})
)
SELECT * FROM both_sources
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source, msg_offset) = 1
"""
_PREVIOUS = """
SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(event_time) OVER w AS ptime
FROM everything WINDOW w AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
"""


def _velocity(seconds: int) -> str:
    return f"""
SELECT transaction_id, count(*) OVER (PARTITION BY account_id ORDER BY event_time
                                      RANGE BETWEEN INTERVAL {seconds} SECONDS PRECEDING AND CURRENT ROW) AS velocity_count
FROM everything
"""


FULL_HISTORY_KPIS_SQL = f"""
WITH everything AS MATERIALIZED ({_ALL}),
txn_history AS ({scored_sql(legs_sql(_PREVIOUS), _velocity(600))})
SELECT * FROM ({KPI_DAILY_SQL})
"""

FRAUD_FEATURES_SQL = f"""
WITH everything AS MATERIALIZED ({_ALL}),
earlier AS (
  SELECT t.transaction_id,
         count(e.transaction_id) AS prior_transactions,
         count(e.transaction_id) FILTER (WHERE e.event_time >= t.event_time - INTERVAL 24 HOURS) AS count_24h,
         coalesce(sum(CAST(e.amount AS DECIMAL(20, 8))) FILTER (WHERE e.event_time >= t.event_time - INTERVAL 24 HOURS), 0) AS amount_24h,
         avg(CAST(e.amount AS DECIMAL(20, 8))) FILTER (WHERE e.event_time >= t.event_time - INTERVAL 720 HOURS) AS mean_30d,
         bool_or(e.device_id = t.device_id) AS device_known,
         bool_or(e.country = t.country AND e.city = t.city) AS place_known,
         bool_or(e.merchant_id = t.merchant_id) AS merchant_known
  FROM everything t LEFT JOIN everything e
    ON e.account_id = t.account_id AND (e.event_time, e.transaction_id) < (t.event_time, t.transaction_id)
  GROUP BY ALL
)
SELECT transaction_id, account_id, event_time, amount, prior_transactions, count_24h,
       CAST(amount_24h AS DOUBLE) AS amount_24h, amount / mean_30d AS amount_ratio_30d, distance_km, speed_kmh,
       prior_transactions > 0 AND NOT coalesce(device_known, false) AS new_device,
       prior_transactions > 0 AND NOT coalesce(place_known, false) AS new_place,
       prior_transactions > 0 AND NOT coalesce(merchant_known, false) AS new_merchant,
       is_simulated_fraud AS label
FROM ({legs_sql(_PREVIOUS)}) JOIN earlier USING (transaction_id)
"""

RULE_SET_BACKTEST_SQL = f"""
WITH everything AS MATERIALIZED ({_ALL}),
live AS MATERIALIZED ({scored_sql(legs_sql(_PREVIOUS), _velocity(600))}),
judged AS (
  SELECT 'live' AS rule_set, transaction_id, is_fraud = 1 AS flagged FROM live
  UNION ALL SELECT 'live_from_80', transaction_id, risk_score >= 80 FROM live
  UNION ALL SELECT 'live_60s', transaction_id, is_fraud = 1 FROM ({scored_sql(legs_sql(_PREVIOUS), _velocity(60))})
  UNION ALL SELECT 'pattern', transaction_id, is_fraud = 1 FROM ({pattern_sql(legs_sql(_PREVIOUS))})
), labelled AS (
  SELECT rule_set, CAST(date_trunc('month', event_time) AS DATE) AS month, account_id, amount, flagged,
         coalesce(is_simulated_fraud, false) AS label
  FROM judged JOIN everything USING (transaction_id) WHERE has_labels
), months AS (
  SELECT rule_set, month, count(*) AS labelled,
         count(*) FILTER (WHERE flagged AND label) AS tp,
         count(*) FILTER (WHERE flagged AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT flagged AND label) AS fn,
         coalesce(sum(amount) FILTER (WHERE flagged AND label), 0) AS caught_amount,
         coalesce(sum(amount) FILTER (WHERE NOT flagged AND label), 0) AS lost_amount,
         count(DISTINCT account_id) FILTER (WHERE flagged AND NOT label) AS disturbed_accounts
  FROM labelled GROUP BY ALL
)
SELECT rule_set, month, labelled, tp, fp, fn, {even_div("tp", "tp + fp", 4)} AS precision, {even_div("tp", "tp + fn", 4)} AS recall,
       caught_amount, lost_amount, disturbed_accounts
FROM months
"""
