SELECT
  CASE
    WHEN customer_age < 25 THEN '18-24'
    WHEN customer_age < 35 THEN '25-34'
    WHEN customer_age < 50 THEN '35-49'
    WHEN customer_age < 65 THEN '50-64'
    ELSE '65+'
  END AS age_group,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct
FROM card_txns
GROUP BY ALL
