WITH payments AS (
  SELECT DISTINCT * FROM auth_events WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
)
SELECT transaction_id, card_id, transaction_ts,
  count(*) OVER (
    PARTITION BY card_id ORDER BY transaction_ts RANGE INTERVAL 24 HOURS PRECEDING
  )::INTEGER AS txn_count_24h
FROM payments
QUALIFY is_international = 1 AND txn_count_24h >= 5
