WITH payments AS (SELECT DISTINCT * FROM auth_events),
history AS (
  SELECT transaction_id, count(*) FILTER (amount > 0) OVER earlier AS spends,
    sum(amount::DECIMAL(24, 2)) FILTER (amount > 0) OVER earlier AS spent
  FROM payments
  WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
  WINDOW earlier AS (PARTITION BY card_id ORDER BY transaction_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT transaction_id, card_id, coalesce(spends, 0) AS earlier_txns,
  spent::DOUBLE / spends AS card_avg, amount / card_avg AS amount_vs_card_avg
FROM payments LEFT JOIN history USING (transaction_id)
