SELECT
  merchant_category,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct,
  coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM card_txns
GROUP BY ALL
