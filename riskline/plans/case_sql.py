"""Reference SQL (DuckDB) for the investigation jobs."""

from __future__ import annotations

ALERT_CASES_SQL = """
WITH gaps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY account_id ORDER BY "timestamp") AS before FROM fraud_alerts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR "timestamp" > before + INTERVAL 24 HOURS)
            OVER (PARTITION BY account_id ORDER BY "timestamp") AS n
  FROM gaps
), cases AS (
  SELECT account_id, n, min("timestamp") AS case_start, max("timestamp") AS case_end,
         list_sort(list_distinct(flatten(list(list_transform(reasons, lambda r: split_part(r, '(', 1)))))) AS rule_families
  FROM numbered GROUP BY ALL
), alerted AS (
  SELECT account_id, n, count(*) AS alerts, CAST(sum(amount) AS DOUBLE) AS exposure
  FROM (SELECT account_id, n, transaction_id, max(amount) AS amount FROM numbered GROUP BY ALL) GROUP BY ALL
), review AS (
  SELECT account_id, n, count(*) AS review_transactions, CAST(sum(amount) AS DOUBLE) AS review_amount
  FROM (
    SELECT c.account_id, n, transaction_id, max(amount) AS amount
    FROM cases c JOIN txn_history h
      ON h.account_id = c.account_id AND h."timestamp" BETWEEN case_start - INTERVAL 24 HOURS AND case_end + INTERVAL 24 HOURS
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fraud_alerts)
    GROUP BY ALL
  ) GROUP BY ALL
)
SELECT account_id, timezone('UTC', case_start) AS case_start, timezone('UTC', case_end) AS case_end, alerts, exposure, rule_families,
       coalesce(review_transactions, 0) AS review_transactions, coalesce(review_amount, 0) AS review_amount
FROM cases JOIN alerted USING (account_id, n) LEFT JOIN review USING (account_id, n)
"""

COMPROMISED_MERCHANTS_SQL = """
WITH first AS (SELECT account_id, min("timestamp") AS f FROM txn_history WHERE is_fraud = 1 GROUP BY 1),
paid AS (
  SELECT merchant_id, h.account_id, "timestamp",
         coalesce("timestamp" >= f - INTERVAL 720 HOURS AND "timestamp" < f, false) AS exposed
  FROM txn_history h LEFT JOIN first USING (account_id) WHERE is_fraud = 0
)
SELECT merchant_id, count(DISTINCT account_id) FILTER (WHERE exposed) AS victims, count(DISTINCT account_id) AS accounts,
       victims / accounts AS victim_share,
       timezone('UTC', min("timestamp") FILTER (WHERE exposed)) AS first_exposure,
       timezone('UTC', max("timestamp") FILTER (WHERE exposed)) AS last_exposure
FROM paid GROUP BY merchant_id HAVING victims > 0
"""

ACCOUNT_LOCKS_SQL = """
WITH RECURSIVE first_alerts AS (
  SELECT * FROM fraud_alerts QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, alert_id) = 1
), locks AS (
  SELECT account_id, min(created_at) AS lock_start, [min(created_at)] AS starts FROM first_alerts GROUP BY account_id
  UNION ALL
  SELECT l.account_id, min(created_at), list_append(starts, min(created_at))
  FROM locks l JOIN first_alerts a ON a.account_id = l.account_id AND created_at >= lock_start + INTERVAL 24 HOURS
  WHERE len(list_filter(starts, lambda s: a."timestamp" >= s AND a."timestamp" < s + INTERVAL 24 HOURS)) = 0
  GROUP BY l.account_id, starts
), refused AS (
  SELECT l.account_id, lock_start, transaction_id, bool_or(is_fraud = 1) AS fraud, max(amount) AS amount
  FROM locks l JOIN txn_history h
    ON h.account_id = l.account_id AND h."timestamp" >= lock_start AND h."timestamp" < lock_start + INTERVAL 24 HOURS
  GROUP BY ALL
)
SELECT account_id, timezone('UTC', lock_start) AS lock_start, timezone('UTC', lock_start + INTERVAL 24 HOURS) AS lock_end,
       count(*) FILTER (WHERE fraud) AS fraud_stopped, CAST(coalesce(sum(amount) FILTER (WHERE fraud), 0) AS DOUBLE) AS fraud_amount,
       count(*) FILTER (WHERE NOT fraud) AS honest_refused, CAST(coalesce(sum(amount) FILTER (WHERE NOT fraud), 0) AS DOUBLE) AS honest_amount
FROM locks LEFT JOIN refused USING (account_id, lock_start)
GROUP BY ALL
"""
