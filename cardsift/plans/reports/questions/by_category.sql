-- Which merchant categories attract fraud, and what does it cost there?
SELECT
  merchant_category,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct,
  zeroifnull(sum(try_cast(amount AS DECIMAL(30, 2))) FILTER (WHERE is_fraud = 1)) AS fraud_amount
FROM transactions
GROUP BY 1
ORDER BY fraud_pct DESC, merchant_category NULLS LAST
