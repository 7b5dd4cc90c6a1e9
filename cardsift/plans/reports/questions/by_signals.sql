-- What do use abroad and a burst of payments signal, alone and together?
SELECT
  is_international,
  if(txn_count_24h >= 5, 'HIGH_VELOCITY', 'NORMAL') AS velocity_flag,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1, 2
ORDER BY fraud_pct DESC, is_international NULLS LAST, velocity_flag
