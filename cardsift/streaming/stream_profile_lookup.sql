WITH payments AS (SELECT DISTINCT * FROM auth_events)
SELECT transaction_id, payments.card_id, amount, card_risk.card_id IS NOT NULL AS in_store,
  risk_flag, fraud_txns, avg_amount,
  CASE WHEN avg_amount > 0 THEN amount / avg_amount END AS amount_vs_card_avg
FROM payments LEFT JOIN card_risk ON payments.card_id = card_risk.card_id
