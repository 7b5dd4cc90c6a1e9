WITH payments AS (SELECT DISTINCT * FROM auth_events WHERE card_id IS NOT NULL)
SELECT
  card_id,
  count(*) AS txns,
  count(*) FILTER (is_fraud = 1) AS fraud_txns,
  round((100 * sum(amount::DECIMAL(24, 2)))::DOUBLE / count(amount)) / 100 AS avg_amount,
  max(transaction_ts) AS last_ts,
  CASE WHEN fraud_txns >= 2 THEN 'HIGH' WHEN fraud_txns = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM payments
GROUP BY card_id
