SELECT DISTINCT transaction_id, card_id, transaction_ts, amount,
  (epoch_us(received_ts) - epoch_us(transaction_ts)) / 1e6 AS delay_seconds,
  CASE
    WHEN transaction_ts IS NULL THEN 'no_time'
    WHEN delay_seconds < 0 THEN 'early'
    WHEN delay_seconds > 3600 THEN 'late'
    ELSE 'on_time'
  END AS timeliness
FROM auth_events
