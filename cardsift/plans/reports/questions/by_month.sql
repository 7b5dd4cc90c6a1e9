-- Does fraud follow the seasons?
SELECT
  month(transaction_ts) AS txn_month,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1
ORDER BY txn_month
