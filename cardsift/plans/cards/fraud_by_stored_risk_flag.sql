SELECT
  card_risk.card_id IS NOT NULL AS in_store,
  risk_flag,
  count(DISTINCT card_txns.card_id) AS cards,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct
FROM card_txns LEFT JOIN card_risk ON card_txns.card_id = card_risk.card_id
GROUP BY ALL
