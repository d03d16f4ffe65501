"""Reference SQL (DuckDB dialect) for the gold views and simple reports.

Each constant states in SQL what the view of the same name returns, over
tables registered as ``txn_history`` and ``fraud_alerts``.  Ratios and means
are rounded half to even with integer arithmetic, so ties such as a mean of
1.015 round exactly as the Spark views round them.
"""

from __future__ import annotations


def even_units(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half to even to ``scale`` places, as an
    integer count of ``10 ** -scale`` units; ``num`` and ``den`` are
    non-negative integer expressions."""
    k = 10**scale
    n = f"(CAST({num} AS HUGEINT) * {k})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    bump = f"CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} AND {q} % 2 = 1 THEN 1 ELSE 0 END"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {q} + {bump} END)"


def even_div(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half to even to ``scale`` places, as a
    double; ``num`` and ``den`` are non-negative integer expressions."""
    return f"(CAST({even_units(num, den, scale)} AS DOUBLE) / {10**scale})"


CENTS = "CAST(amount * 100 AS HUGEINT)"
DAY = 'CAST(timezone(\'UTC\', "timestamp") AS DATE)'


def _pct(f: str, n: str) -> str:
    return even_div(f"100 * {f}", n, 2)


def _money(cents: str) -> str:
    return f"CAST({cents} AS DOUBLE) / 100"


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS total_fraud_transactions,
       count(*) FILTER (WHERE is_fraud = 0) AS total_legit_transactions,
       {_pct("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS fraud_rate_pct,
       {_money(f"coalesce(sum({CENTS}), 0)")} AS total_volume_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS total_fraud_amount,
       {even_div(f"sum({CENTS})", "count(*)", 0)} / 100 AS avg_ticket_amount,
       {even_div(f"sum({CENTS}) FILTER (WHERE is_fraud = 1)", "count(*) FILTER (WHERE is_fraud = 1)", 0)} / 100 AS avg_fraud_ticket_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score,
       count(DISTINCT account_id) AS total_unique_accounts,
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS total_compromised_accounts,
       timezone('UTC', max("timestamp")) AS last_processed_transaction_time
FROM txn_history
"""

KPI_DAILY_SQL = f"""
SELECT {DAY} AS date,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS total_fraud_transactions,
       count(*) FILTER (WHERE is_fraud = 0) AS total_legit_transactions,
       {_pct("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS fraud_rate_pct,
       {_money(f"sum({CENTS})")} AS total_volume_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS total_fraud_amount,
       {even_div(f"sum({CENTS})", "count(*)", 0)} / 100 AS avg_ticket_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score,
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS total_compromised_accounts
FROM txn_history GROUP BY 1
"""

GEO_RISK_SQL = f"""
SELECT {DAY} AS date, country, city,
       round_even(avg(latitude), 4) AS latitude,
       round_even(avg(longitude), 4) AS longitude,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {_pct("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS fraud_rate_pct,
       {_money(f"sum({CENTS})")} AS total_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS fraud_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score
FROM txn_history GROUP BY 1, 2, 3
"""

MERCHANT_CATEGORY_RISK_SQL = f"""
SELECT {DAY} AS date, merchant_category,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {_pct("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS fraud_rate_pct,
       {_money(f"sum({CENTS})")} AS total_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS fraud_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score,
       {even_div(f"sum({CENTS}) FILTER (WHERE is_fraud = 1)", "count(*) FILTER (WHERE is_fraud = 1)", 0)} / 100 AS avg_fraud_amount
FROM txn_history GROUP BY 1, 2
"""

TIMESERIES_MINUTE_SQL = f"""
SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS time_minute,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {_money(f"sum({CENTS})")} AS total_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS fraud_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score
FROM txn_history GROUP BY 1
"""

FRAUD_BY_REASON_SQL = f"""
SELECT date, fraud_rule,
       count(*) AS triggered_occurrences,
       {_money(f"sum({CENTS})")} AS exposed_amount,
       {even_div("sum(risk_score)", "count(*)", 1)} AS avg_risk_score
FROM (SELECT {DAY} AS date, unnest(reasons) AS fraud_rule, amount, risk_score
      FROM txn_history WHERE is_fraud = 1 AND len(reasons) > 0)
GROUP BY 1, 2
"""

ALERT_DETAIL_VIEW_SQL = """
SELECT alert_id, transaction_id, account_id,
       timezone('UTC', "timestamp") AS "timestamp",
       date_trunc('second', timezone('UTC', "timestamp")) AS alert_datetime,
       CAST(timezone('UTC', "timestamp") AS DATE) AS alert_date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS alert_hour,
       CAST(amount AS DOUBLE) AS amount, risk_score,
       array_to_string(reasons, ' | ') AS fraud_reasons,
       CAST(len(reasons) AS INTEGER) AS rules_triggered_count,
       latitude, longitude, city, country,
       timezone('UTC', created_at) AS created_at
FROM fraud_alerts
"""

LOAD_RECONCILIATION_SQL = f"""
SELECT h.n AS history_rows, h.f AS fraud_rows, {even_div("100 * h.f", "h.n", 2)} AS fraud_pct,
       a.n AS alert_rows, h.first_ts AS first_timestamp, h.last_ts AS last_timestamp
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f,
             timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts
      FROM txn_history) h,
     (SELECT count(*) AS n FROM fraud_alerts) a
"""

KPI_BY_CURRENCY_SQL = f"""
SELECT {DAY} AS date, currency,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {_money(f"sum({CENTS})")} AS total_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS fraud_amount
FROM txn_history GROUP BY 1, 2
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT {DAY} AS date,
       CAST(CASE WHEN risk_score >= 100 THEN 100 ELSE (risk_score // 10) * 10 END AS INTEGER) AS score_band,
       count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM txn_history GROUP BY 1, 2
"""

TRIAGE_CARDS_SQL = f"""
SELECT count(*) AS alerts,
       {_money(f"coalesce(sum({CENTS}), 0)")} AS exposure,
       count(DISTINCT account_id) AS accounts,
       count(*) FILTER (WHERE risk_score BETWEEN 95 AND 100) AS critical_alerts
FROM fraud_alerts
"""

ACCOUNT_RISK_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {_money(f"sum({CENTS})")} AS total_amount,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS fraud_amount,
       max(risk_score) AS max_risk_score,
       timezone('UTC', min("timestamp") FILTER (WHERE is_fraud = 1)) AS first_fraud_time,
       timezone('UTC', max("timestamp") FILTER (WHERE is_fraud = 1)) AS last_fraud_time,
       count(DISTINCT {DAY}) AS active_days
FROM txn_history GROUP BY 1
"""

EXPOSURE_BY_RULE_FAMILY_SQL = f"""
SELECT rule_family, count(*) AS occurrences,
       {_money(f"sum({CENTS})")} AS exposed_amount,
       count(DISTINCT account_id) AS accounts
FROM (SELECT DISTINCT r, account_id, amount, rule_family
      FROM (SELECT row_number() OVER () AS r, account_id, amount,
                   split_part(unnest(reasons), '(', 1) AS rule_family
            FROM txn_history WHERE is_fraud = 1))
GROUP BY 1
"""

REPEAT_OFFENDER_ACCOUNTS_SQL = f"""
SELECT account_id,
       count(DISTINCT {DAY}) AS alert_days,
       count(*) AS alerts,
       {_money(f"sum({CENTS})")} AS exposure,
       timezone('UTC', min("timestamp")) AS first_alert,
       timezone('UTC', max("timestamp")) AS last_alert,
       count(DISTINCT (country, city)) AS distinct_cities
FROM fraud_alerts GROUP BY 1
HAVING count(DISTINCT {DAY}) >= 2
"""

ROLLING_7DAY_FRAUD_RATE_SQL = f"""
WITH span AS (SELECT min({DAY}) AS a, max({DAY}) AS b FROM txn_history),
days AS (SELECT CAST(d AS DATE) AS date FROM span, range(span.a, span.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE span.a IS NOT NULL),
w AS (SELECT days.date,
             count(h.amount) AS n,
             count(h.amount) FILTER (WHERE h.is_fraud = 1) AS f,
             coalesce(sum(CAST(h.amount * 100 AS HUGEINT)) FILTER (WHERE h.is_fraud = 1), 0) AS fc
      FROM days LEFT JOIN txn_history h
        ON CAST(timezone('UTC', h."timestamp") AS DATE) BETWEEN days.date - 6 AND days.date
      GROUP BY days.date)
SELECT date, n AS transactions_7d, f AS fraud_7d,
       {_pct("f", "n")} AS fraud_rate_7d_pct,
       {_money("fc")} AS fraud_amount_7d
FROM w
"""

FIRST_ALERT_PER_ACCOUNT_SQL = """
WITH ranked AS (
    SELECT account_id, alert_id, "timestamp",
           row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", transaction_id, alert_id) AS rn
    FROM fraud_alerts),
f AS (SELECT account_id, alert_id AS first_alert_id, "timestamp" AS first_alert_time FROM ranked WHERE rn = 1),
seen AS (SELECT account_id, min("timestamp") AS first_seen FROM txn_history GROUP BY account_id),
prior AS (SELECT f.account_id, count(h."timestamp") AS n
          FROM f LEFT JOIN txn_history h ON h.account_id = f.account_id AND h."timestamp" < f.first_alert_time
          GROUP BY f.account_id)
SELECT f.account_id, f.first_alert_id,
       timezone('UTC', f.first_alert_time) AS first_alert_time,
       timezone('UTC', seen.first_seen) AS first_seen,
       (epoch_us(f.first_alert_time) - epoch_us(seen.first_seen)) / 86400000000.0 AS days_active_before,
       prior.n AS prior_transactions
FROM f LEFT JOIN seen USING (account_id) JOIN prior USING (account_id)
"""

ALERTS_BY_RULE_SQL = """
WITH e AS (SELECT alert_id, split_part(unnest(reasons), '(', 1) AS rule_family FROM fraud_alerts)
SELECT rule_family, count(*) AS appearances, count(DISTINCT alert_id) AS alerts
FROM e GROUP BY 1
"""

CITY_RANKING_SQL = f"""
SELECT country, city, count(*) AS incidents,
       {_money(f"sum({CENTS})")} AS exposure,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM fraud_alerts GROUP BY country, city
"""

DUPLICATE_HISTORY_AUDIT_SQL = """
WITH g AS (
    SELECT transaction_id,
           count(*) AS copies,
           count(DISTINCT (transaction_id, account_id, "timestamp", amount, currency, merchant_id,
                           merchant_category, latitude, longitude, city, country, device_id,
                           risk_score, is_fraud, reasons)) AS versions,
           min(processed_at) AS first_processed,
           max(processed_at) AS last_processed,
           arg_max(amount, (processed_at, amount)) AS latest_amount
    FROM txn_history GROUP BY transaction_id HAVING count(*) > 1)
SELECT transaction_id, copies, versions,
       timezone('UTC', first_processed) AS first_processed,
       timezone('UTC', last_processed) AS last_processed,
       CAST((copies - 1) * latest_amount AS DOUBLE) AS double_counted_amount
FROM g
"""

DIM_CALENDAR_SQL = f"""
WITH span AS (SELECT min({DAY}) AS a, max({DAY}) AS b FROM txn_history),
days AS (SELECT CAST(d AS DATE) AS date FROM span, range(span.a, span.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE span.a IS NOT NULL),
c AS (SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday
      FROM days)
SELECT date, year, month, day,
       CAST(date - weekday AS DATE) AS week_start,
       weekday,
       weekday >= 5 AS is_weekend,
       CASE WHEN day BETWEEN 14 AND 16 THEN 'mid_month' WHEN day >= 28 THEN 'month_end' ELSE 'ordinary' END AS day_class,
       (CASE WHEN day BETWEEN 14 AND 16 THEN 1.40 WHEN day >= 28 THEN 1.45 ELSE 1.0 END)
       * (CASE weekday WHEN 0 THEN 0.85 WHEN 4 THEN 1.30 WHEN 5 THEN 1.30 WHEN 6 THEN 1.10 ELSE 1.0 END)
       * (CASE WHEN month = 2 AND day BETWEEN 12 AND 15 THEN 1.30 WHEN month IN (7, 8) THEN 1.15 ELSE 1.0 END)
       AS multiplier
FROM c
"""

INCIDENT_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, transaction_id, alert_id) AS INTEGER) AS rank,
       alert_id,
       date_trunc('second', timezone('UTC', "timestamp")) AS alert_datetime,
       account_id, city,
       CAST(amount AS DOUBLE) AS amount,
       risk_score,
       array_to_string(reasons, ' | ') AS fraud_reasons,
       risk_score BETWEEN 95 AND 100 AS is_critical
FROM fraud_alerts
ORDER BY rank
LIMIT 50
"""

HEAVY_HITTER_ACCOUNTS_SQL = f"""
WITH per AS (SELECT {DAY} AS date, account_id, count(*) AS transactions, sum({CENTS}) AS cents
             FROM txn_history GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY transactions DESC, account_id) AS rn,
             sum(transactions) OVER (PARTITION BY date) AS day_total
      FROM per)
SELECT date, CAST(rn AS INTEGER) AS rank, account_id, transactions,
       {_money("cents")} AS amount,
       {_pct("transactions", "day_total")} AS share_pct
FROM r WHERE rn <= 10
"""

MERCHANT_RISK_RANKING_SQL = f"""
WITH m AS (SELECT merchant_id, count(*) AS transactions,
                  count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
                  coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0) AS fraud_cents
           FROM txn_history GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY fraud_cents DESC, fraud_count DESC, merchant_id) AS rn
      FROM m WHERE fraud_count >= 1)
SELECT CAST(rn AS INTEGER) AS rank, merchant_id, transactions, fraud_count,
       {_money("fraud_cents")} AS fraud_amount,
       {_pct("fraud_count", "transactions")} AS fraud_rate_pct
FROM r WHERE rn <= 100
"""

RULE_COOCCURRENCE_SQL = f"""
WITH fam AS (SELECT DISTINCT alert_id, amount, split_part(unnest(reasons), '(', 1) AS family FROM fraud_alerts)
SELECT a.family AS family_a, b.family AS family_b,
       count(*) AS alerts,
       {_money("sum(CAST(a.amount * 100 AS HUGEINT))")} AS exposure
FROM fam a JOIN fam b ON a.alert_id = b.alert_id AND a.family < b.family
GROUP BY 1, 2
"""

SEASONALITY_PROFILE_SQL = f"""
WITH span AS (SELECT min({DAY}) AS a, max({DAY}) AS b FROM txn_history),
days AS (SELECT CAST(d AS DATE) AS date FROM span, range(span.a, span.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE span.a IS NOT NULL),
h AS (SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hr,
             CAST(isodow(timezone('UTC', "timestamp")) - 1 AS INTEGER) AS wd,
             is_fraud FROM txn_history),
slots AS (SELECT 'hour' AS profile, CAST(v AS INTEGER) AS value, (SELECT count(*) FROM days) AS ndays FROM range(24) t(v)
          UNION ALL
          SELECT 'weekday', CAST(v AS INTEGER),
                 (SELECT count(*) FROM days WHERE isodow(date) - 1 = v) FROM range(7) t(v)),
counts AS (SELECT 'hour' AS profile, hr AS value, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f FROM h GROUP BY 2
           UNION ALL
           SELECT 'weekday', wd, count(*), count(*) FILTER (WHERE is_fraud = 1) FROM h GROUP BY 2),
total AS (SELECT count(*) AS n FROM txn_history)
SELECT s.profile, s.value,
       coalesce(c.n, 0) AS transactions,
       {_pct("coalesce(c.n, 0)", "total.n")} AS share_pct,
       {even_div("coalesce(c.n, 0)", "s.ndays", 2)} AS per_day,
       {_pct("c.f", "c.n")} AS fraud_rate_pct
FROM slots s CROSS JOIN total LEFT JOIN counts c ON c.profile = s.profile AND c.value = s.value
"""

STAR_SLICE_SQL = """
SELECT alert_id, transaction_id, account_id, timezone('UTC', "timestamp") AS "timestamp",
       CAST(amount AS DOUBLE) AS amount, risk_score, city
FROM fraud_alerts a
WHERE EXISTS (
    SELECT 1 FROM txn_history h
    WHERE h.transaction_id = a.transaction_id
      AND CAST(timezone('UTC', h."timestamp") AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
      AND h.merchant_category = 'ELECTRONICS'
      AND list_contains(list_transform(h.reasons, lambda r: split_part(r, '(', 1)), 'HIGH_VELOCITY_BURST'))
"""

RISK_BY_DIMENSION_SQL = f"""
WITH d AS (SELECT 'merchant_category' AS dimension, merchant_category AS value, amount, is_fraud FROM txn_history
           UNION ALL
           SELECT 'city', city, amount, is_fraud FROM txn_history),
g AS (SELECT dimension, value, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f,
             coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0) AS fc
      FROM d GROUP BY 1, 2),
t AS (SELECT coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0) AS tc FROM txn_history)
SELECT dimension, value, n AS total_transactions, f AS fraud_count,
       {_pct("f", "n")} AS fraud_rate_pct,
       {_money("fc")} AS fraud_amount,
       {_pct("fc", "tc")} AS exposure_share_pct
FROM g CROSS JOIN t
"""

ALERT_LATENCY_DAILY_SQL = f"""
WITH l AS (SELECT {DAY} AS date,
                  (epoch_us(created_at) - epoch_us("timestamp")) / 1000000.0 AS latency_s
           FROM fraud_alerts),
r AS (SELECT date, latency_s,
             row_number() OVER (PARTITION BY date ORDER BY latency_s) AS rn,
             count(*) OVER (PARTITION BY date) AS n
      FROM l)
SELECT date, count(*) AS alerts,
       min(latency_s) FILTER (WHERE rn * 100 >= 50 * n) AS p50_latency_s,
       min(latency_s) FILTER (WHERE rn * 100 >= 95 * n) AS p95_latency_s,
       max(latency_s) AS max_latency_s,
       count(*) FILTER (WHERE latency_s > 60) AS over_60s
FROM r GROUP BY date
"""

CONTRACT_DRIFT_SQL = """
WITH c AS (
    SELECT 'merchant_category' AS column_name, merchant_category AS value, "timestamp" FROM txn_history
    WHERE merchant_category NOT IN ('GROCERY', 'ELECTRONICS', 'LUXURY_GOODS', 'TRAVEL', 'GAMBLING', 'RESTAURANT', 'CASH_ADVANCE')
    UNION ALL
    SELECT 'currency', currency, "timestamp" FROM txn_history WHERE currency NOT IN ('USD', 'EUR', 'MXN', 'GBP', 'CAD')
    UNION ALL
    SELECT 'country', country, "timestamp" FROM txn_history WHERE length(country) <> 2
    UNION ALL
    SELECT 'city', city, "timestamp" FROM txn_history WHERE city IN ('', 'None')
    UNION ALL
    SELECT 'device_id', device_id, "timestamp" FROM txn_history WHERE device_id IN ('', 'None'))
SELECT column_name, value, count(*) AS rows, timezone('UTC', min("timestamp")) AS first_seen
FROM c GROUP BY 1, 2
"""


def _change(x: str) -> str:
    """Month-over-month change of the measure held in integer units ``x``."""
    p = f"lag({x}) OVER (ORDER BY month)"
    mag = even_div(f"100 * abs({x} - {p})", p, 2)
    return f"CASE WHEN {p} IS NULL OR {p} = 0 OR {x} IS NULL THEN NULL ELSE sign({x} - {p}) * {mag} END"


# (measure, its integer units column, units per value, output type)
_PERIOD_MEASURES = (
    ("transactions", "t_u", 1, "BIGINT"),
    ("fraud_rate_pct", "r_u", 100, "DOUBLE"),
    ("exposure", "e_u", 100, "DOUBLE"),
    ("compromised_accounts", "c_u", 1, "BIGINT"),
    ("avg_risk_score", "a_u", 10, "DOUBLE"),
)
_PERIOD_COLUMNS = ",\n       ".join(
    f"CAST({u} AS {t}) / {k} AS {x}, CAST(lag({u}) OVER (ORDER BY month) AS {t}) / {k} AS prev_{x}, {_change(u)} AS {x}_change_pct"
    if t == "DOUBLE"
    else f"CAST({u} AS {t}) AS {x}, CAST(lag({u}) OVER (ORDER BY month) AS {t}) AS prev_{x}, {_change(u)} AS {x}_change_pct"
    for x, u, k, t in _PERIOD_MEASURES
)

KPI_PERIOD_CHANGE_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', {DAY}) AS DATE) AS month, count(*) AS n,
                  count(*) FILTER (WHERE is_fraud = 1) AS f,
                  coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0) AS fc,
                  count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS ca,
                  sum(risk_score) AS rs
           FROM txn_history GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m HAVING count(*) > 0),
u AS (SELECT s.month, coalesce(m.n, 0) AS t_u, {even_units("100 * m.f", "m.n", 2)} AS r_u,
             coalesce(m.fc, 0) AS e_u, coalesce(m.ca, 0) AS c_u, {even_units("m.rs", "m.n", 1)} AS a_u
      FROM s LEFT JOIN m ON m.month = s.month)
SELECT month,
       {_PERIOD_COLUMNS}
FROM u
"""

HISTORY_ALERT_RECONCILIATION_SQL = """
WITH h AS (SELECT transaction_id, count(*) AS history_rows, bool_or(is_fraud = 1) AS flagged
           FROM txn_history GROUP BY 1),
a AS (SELECT transaction_id, count(*) AS alert_rows FROM fraud_alerts GROUP BY 1),
mm AS (SELECT DISTINCT transaction_id FROM fraud_alerts x
       WHERE NOT EXISTS (SELECT 1 FROM txn_history y
                         WHERE y.transaction_id = x.transaction_id AND y.account_id = x.account_id
                           AND y."timestamp" = x."timestamp" AND y.amount = x.amount
                           AND y.risk_score = x.risk_score AND y.reasons = x.reasons)),
ids AS (SELECT transaction_id FROM h UNION SELECT transaction_id FROM a),
j AS (SELECT i.transaction_id, coalesce(h.history_rows, 0) AS hr, coalesce(a.alert_rows, 0) AS ar,
             coalesce(h.flagged, false) AS fl, mm.transaction_id IS NOT NULL AS m
      FROM ids i LEFT JOIN h ON h.transaction_id = i.transaction_id
                 LEFT JOIN a ON a.transaction_id = i.transaction_id
                 LEFT JOIN mm ON mm.transaction_id = i.transaction_id),
k AS (SELECT transaction_id, hr, ar,
             list_filter([CASE WHEN fl AND ar = 0 THEN 'missing_alert' END,
                          CASE WHEN ar > 0 AND NOT fl THEN 'orphan_alert' END,
                          CASE WHEN ar > 1 THEN 'duplicate_alert' END,
                          CASE WHEN m THEN 'value_mismatch' END], lambda x: x IS NOT NULL) AS issue
      FROM j)
SELECT transaction_id, hr AS history_rows, ar AS alert_rows, issue FROM k WHERE len(issue) > 0
"""

HAVERSINE_A = "pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)"

RULE_VS_STORED_SCORE_DRIFT_SQL = f"""
WITH v AS (SELECT DISTINCT transaction_id, account_id, "timestamp", amount, currency, merchant_id, merchant_category,
                  latitude, longitude, city, country, device_id, risk_score, is_fraud, reasons
           FROM txn_history),
one AS (SELECT * FROM v WHERE transaction_id IN (SELECT transaction_id FROM v GROUP BY 1 HAVING count(*) = 1)),
s AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag("timestamp") OVER w AS pt,
             count(*) OVER (PARTITION BY account_id ORDER BY "timestamp"
                            RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS vc
      FROM one WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", transaction_id)),
l AS (SELECT *, CASE WHEN pt IS NULL THEN 0.0
                     ELSE 2 * 6371.0 * atan2(sqrt({HAVERSINE_A}), sqrt(greatest(0.0, 1 - ({HAVERSINE_A})))) END AS d,
             CASE WHEN pt IS NULL THEN NULL
                  WHEN epoch_us("timestamp") = epoch_us(pt) THEN 1.0
                  ELSE abs(epoch_us("timestamp") - epoch_us(pt)) / 1000000.0 END AS gap
      FROM s),
f AS (SELECT *, coalesce(pt IS NOT NULL AND d / gap * 3600.0 > 800.0 AND d > 150.0, false) AS travel,
             vc > 3 AS burst, CAST(amount AS DOUBLE) >= 800.0 AS high
      FROM l),
r AS (SELECT *, least(100, 60 * CAST(travel AS INT) + 40 * CAST(burst AS INT) + 20 * CAST(high AS INT)) AS score,
             list_filter([CASE WHEN travel THEN 'IMPOSSIBLE_TRAVEL_DETECTED' END,
                          CASE WHEN burst THEN 'HIGH_VELOCITY_BURST(' || vc || '_tx_in_10m)' END,
                          CASE WHEN high THEN 'HIGH_TRANSACTION_AMOUNT' END], lambda x: x IS NOT NULL) AS why
      FROM f)
SELECT transaction_id, account_id, timezone('UTC', "timestamp") AS "timestamp", risk_score AS stored_score,
       is_fraud AS stored_is_fraud, CAST(score AS INT) AS rescored_score,
       CAST(score > 80 AS INT) AS rescored_is_fraud, why AS rescored_reasons
FROM r WHERE CAST(score > 80 AS INT) <> is_fraud
"""

KPI_AS_REPORTED_SQL = f"""
WITH stored AS (
  SELECT *, {DAY} AS date, CAST(timezone('UTC', processed_at) AS DATE) AS report_date FROM txn_history
), versions AS (SELECT DISTINCT date, report_date FROM stored)
SELECT v.date, v.report_date,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS total_fraud_transactions,
       {_pct("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS fraud_rate_pct,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1), 0)")} AS total_fraud_amount,
       count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS total_compromised_accounts,
       count(*) FILTER (WHERE s.report_date = v.report_date) AS new_transactions,
       {_money(f"coalesce(sum({CENTS}) FILTER (WHERE is_fraud = 1 AND s.report_date = v.report_date), 0)")} AS new_fraud_amount,
       v.report_date = max(v.report_date) OVER (PARTITION BY v.date) AS is_current
FROM versions v JOIN stored s ON s.date = v.date AND s.report_date <= v.report_date
GROUP BY v.date, v.report_date
"""

HISTORY_ALERT_REPAIR_SQL = """
WITH kept AS (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM txn_history h
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_at DESC, h DESC) = 1
), stored AS (
  SELECT * FROM fraud_alerts QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, alert_id) = 1
)
SELECT k.transaction_id, k.account_id, timezone('UTC', k."timestamp") AS "timestamp", k.amount, k.currency, k.merchant_id,
       k.merchant_category, k.latitude, k.longitude, k.city, k.country, k.device_id, k.risk_score, k.is_fraud, k.reasons,
       timezone('UTC', k.processed_at) AS processed_at, copies,
       CASE WHEN k.is_fraud = 1 THEN coalesce(alert_id, regexp_replace(md5(k.transaction_id), '(.{8})(.{4})(.{4})(.{4})(.{12})', '\\1-\\2-\\3-\\4-\\5')) END AS alert_id,
       CASE WHEN k.is_fraud <> 1 THEN NULL
            WHEN alert_id IS NULL THEN 'created'
            WHEN (k.account_id, k."timestamp", k.amount, k.risk_score, k.reasons, k.latitude, k.longitude, k.city, k.country)
               = (s.account_id, s."timestamp", s.amount, s.risk_score, s.reasons, s.latitude, s.longitude, s.city, s.country) THEN 'kept'
            ELSE 'corrected' END AS alert_action
FROM kept k LEFT JOIN stored s USING (transaction_id)
"""

ORACLES = {
    "kpi_summary": KPI_SUMMARY_SQL,
    "kpi_daily": KPI_DAILY_SQL,
    "kpi_as_reported": KPI_AS_REPORTED_SQL,
    "history_alert_repair": HISTORY_ALERT_REPAIR_SQL,
    "geo_risk": GEO_RISK_SQL,
    "merchant_category_risk": MERCHANT_CATEGORY_RISK_SQL,
    "timeseries_minute": TIMESERIES_MINUTE_SQL,
    "fraud_by_reason": FRAUD_BY_REASON_SQL,
    "alert_detail_view": ALERT_DETAIL_VIEW_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "kpi_by_currency": KPI_BY_CURRENCY_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "triage_cards": TRIAGE_CARDS_SQL,
    "account_risk_summary": ACCOUNT_RISK_SUMMARY_SQL,
    "exposure_by_rule_family": EXPOSURE_BY_RULE_FAMILY_SQL,
    "repeat_offender_accounts": REPEAT_OFFENDER_ACCOUNTS_SQL,
    "rolling_7day_fraud_rate": ROLLING_7DAY_FRAUD_RATE_SQL,
    "first_alert_per_account": FIRST_ALERT_PER_ACCOUNT_SQL,
    "alerts_by_rule": ALERTS_BY_RULE_SQL,
    "city_ranking": CITY_RANKING_SQL,
    "duplicate_history_audit": DUPLICATE_HISTORY_AUDIT_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "incident_queue": INCIDENT_QUEUE_SQL,
    "heavy_hitter_accounts": HEAVY_HITTER_ACCOUNTS_SQL,
    "merchant_risk_ranking": MERCHANT_RISK_RANKING_SQL,
    "rule_cooccurrence": RULE_COOCCURRENCE_SQL,
    "seasonality_profile": SEASONALITY_PROFILE_SQL,
    "star_slice": STAR_SLICE_SQL,
    "risk_by_dimension": RISK_BY_DIMENSION_SQL,
    "alert_latency_daily": ALERT_LATENCY_DAILY_SQL,
    "category_contract_drift": CONTRACT_DRIFT_SQL,
    "kpi_period_change": KPI_PERIOD_CHANGE_SQL,
    "history_alert_reconciliation": HISTORY_ALERT_RECONCILIATION_SQL,
    "rule_vs_stored_score_drift": RULE_VS_STORED_SCORE_DRIFT_SQL,
}
