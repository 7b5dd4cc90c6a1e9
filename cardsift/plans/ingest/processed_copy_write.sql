SELECT *,
  hour(transaction_ts)::INTEGER AS txn_hour,
  month(transaction_ts)::INTEGER AS txn_month,
  dayofweek(transaction_ts)::INTEGER + 1 AS txn_dow,
  transaction_ts::DATE AS txn_date,
  if(hour(transaction_ts) NOT BETWEEN 5 AND 22, 1, 0) AS is_night,
  if(txn_count_24h >= 5, 1, 0) AS high_velocity,
  if(minutes_since_last_txn < 5, 1, 0) AS rapid_repeat,
  CASE
    WHEN amount < 500 THEN '1. <500'
    WHEN amount < 2000 THEN '2. 500-1999'
    WHEN amount < 5000 THEN '3. 2000-4999'
    WHEN amount < 10000 THEN '4. 5000-9999'
    ELSE '5. 10000+'
  END AS amount_band
FROM card_txns
