-- At what time of day does fraud happen?
SELECT
  hour(transaction_ts) AS txn_hour,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1
ORDER BY txn_hour
