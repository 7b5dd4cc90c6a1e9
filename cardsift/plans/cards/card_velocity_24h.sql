WITH payments AS (SELECT DISTINCT * FROM auth_events)
SELECT transaction_id, card_id, transaction_ts,
  CASE WHEN card_id IS NOT NULL AND transaction_ts IS NOT NULL THEN
    count(*) OVER (PARTITION BY card_id ORDER BY transaction_ts RANGE INTERVAL 24 HOURS PRECEDING)
  END::INTEGER AS txn_count_24h
FROM payments
