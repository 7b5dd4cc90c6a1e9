WITH payments AS (SELECT DISTINCT * FROM auth_events),
history AS (
  SELECT transaction_id,
    count(*) OVER (PARTITION BY card_id ORDER BY transaction_ts RANGE INTERVAL 24 HOURS PRECEDING)
      AS recent,
    lag(transaction_ts) OVER (PARTITION BY card_id ORDER BY transaction_ts, transaction_id)
      AS previous_ts,
    avg(amount) FILTER (amount > 0) OVER (
      PARTITION BY card_id ORDER BY transaction_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS card_avg
  FROM payments
  WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
)
SELECT
  is_international,
  if(recent >= 5, 1, 0) AS high_velocity,
  if(transaction_ts < previous_ts + INTERVAL 5 MINUTES, 1, 0) AS rapid_repeat,
  count(*) AS txns,
  count(*) FILTER (is_fraud = 1) AS fraud_txns,
  max(recent)::INTEGER AS max_txn_24h,
  avg(amount / card_avg) AS avg_ratio
FROM payments LEFT JOIN history USING (transaction_id)
GROUP BY ALL
