WITH payments AS (
  SELECT DISTINCT * FROM auth_events WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
),
marked AS (
  SELECT *,
    transaction_ts >= lag(transaction_ts) OVER (PARTITION BY card_id ORDER BY transaction_ts)
      + INTERVAL 5 MINUTES AS is_break
  FROM payments
),
numbered AS (
  SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY card_id ORDER BY transaction_ts) AS burst
  FROM marked
)
SELECT card_id, min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts, count(*) AS txns,
  count(*) FILTER (is_fraud = 1) AS fraud_txns,
  coalesce(sum(amount::DECIMAL(24, 2)), 0)::DOUBLE AS total_amount
FROM numbered
GROUP BY card_id, burst
HAVING txns > 1
