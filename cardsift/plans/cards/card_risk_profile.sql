SELECT
  card_id,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round((100 * sum(amount::DECIMAL(24, 2)))::DOUBLE / count(amount)) / 100 AS avg_amount,
  max(txn_count_24h) AS max_txn_24h,
  CASE WHEN fraud_txns >= 2 THEN 'HIGH' WHEN fraud_txns = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM card_txns
GROUP BY card_id
