"""Reference SQL (DuckDB) for the dashboard's cube and star schema."""

from __future__ import annotations

_FAMILIES = "list_distinct(list_transform(reasons, lambda r: split_part(r, '(', 1)))"
_UTC = """timezone('UTC', "timestamp")"""

FILTER_CUBE_SQL = f"""
WITH rows AS (
  SELECT *, CAST(date_trunc('month', {_UTC}) AS DATE) AS month, unnest(list_append({_FAMILIES}, NULL)) AS rule_family
  FROM txn_history
), ways AS (
  SELECT * FROM (VALUES (true), (false)) a(by_month), (VALUES (true), (false)) b(by_place), (VALUES (true), (false)) c(by_category)
), repeated AS (
  SELECT by_month, by_place, by_category,
         CASE WHEN by_month THEN month END AS month, CASE WHEN by_place THEN country END AS country,
         CASE WHEN by_place THEN city END AS city, CASE WHEN by_category THEN merchant_category END AS merchant_category,
         rule_family, transaction_id, account_id, amount, is_fraud
  FROM rows, ways
), ids AS (
  SELECT DISTINCT by_month, by_place, by_category, month, country, city, merchant_category, rule_family, transaction_id FROM repeated
), alerts AS (
  SELECT by_month, by_place, by_category, month, country, city, merchant_category, rule_family, count(*) AS alerts
  FROM ids JOIN (SELECT transaction_id FROM fraud_alerts) USING (transaction_id) GROUP BY ALL
), figures AS (
  SELECT by_month, by_place, by_category, month, country, city, merchant_category, rule_family,
         count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
         CAST(sum(amount) AS DOUBLE) AS total_amount, CAST(coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0) AS DOUBLE) AS exposure,
         count(DISTINCT account_id) FILTER (WHERE is_fraud = 1) AS compromised_accounts
  FROM repeated GROUP BY ALL
)
SELECT f.month, f.country, f.city, f.merchant_category, f.rule_family, transactions, fraud_count, total_amount, exposure,
       compromised_accounts, coalesce(alerts, 0) AS alerts
FROM figures f LEFT JOIN alerts a
  ON (f.by_month, f.by_place, f.by_category) = (a.by_month, a.by_place, a.by_category)
 AND (f.month, f.country, f.city, f.merchant_category, f.rule_family)
     IS NOT DISTINCT FROM (a.month, a.country, a.city, a.merchant_category, a.rule_family)
"""

#: The fact rows without their keys, whose values are open.
STAR_FACTS_SQL = f"""
SELECT transaction_id, {_UTC} AS "timestamp", CAST({_UTC} AS DATE) AS date, account_id, merchant_id, merchant_category, country, city,
       device_id, list_sort({_FAMILIES}) AS rule_families, amount, currency, latitude, longitude, risk_score, is_fraud
FROM txn_history
"""
