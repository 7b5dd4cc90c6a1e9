WITH payments AS (SELECT DISTINCT * FROM auth_events WHERE transaction_ts IS NOT NULL)
SELECT
  date_trunc('hour', transaction_ts) AS hour_start,
  channel,
  count(*) AS txns,
  count(*) FILTER (is_fraud IN (0, 1)) AS labelled,
  count(*) FILTER (is_fraud = 1) AS fraud_txns,
  round(1e5 * fraud_txns / nullif(labelled, 0)) / 1e3 AS fraud_pct,
  coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM payments
GROUP BY hour_start, channel
