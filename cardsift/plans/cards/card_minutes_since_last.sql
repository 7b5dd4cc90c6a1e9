WITH payments AS (SELECT DISTINCT * FROM auth_events),
gaps AS (
  SELECT transaction_id, lag(transaction_id) OVER card AS previous_id,
    (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER card)) / 60e6 AS minutes_since_last_txn
  FROM payments
  WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
  WINDOW card AS (PARTITION BY card_id ORDER BY transaction_ts, transaction_id)
)
SELECT transaction_id, card_id, previous_id, minutes_since_last_txn,
  if(minutes_since_last_txn < 5, 1, 0) AS rapid_repeat
FROM payments LEFT JOIN gaps USING (transaction_id)
