-- Which ten merchants of some size have the highest fraud rate?
SELECT
  merchant_id,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1
HAVING txns >= 150
ORDER BY fraud_pct DESC, fraud_txns DESC, merchant_id NULLS LAST
LIMIT 10
