SELECT
  CASE
    WHEN amount < 500 THEN '1. <500'
    WHEN amount < 2000 THEN '2. 500-1999'
    WHEN amount < 5000 THEN '3. 2000-4999'
    WHEN amount < 10000 THEN '4. 5000-9999'
    ELSE '5. 10000+'
  END AS amount_band,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct,
  coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM card_txns
GROUP BY ALL
