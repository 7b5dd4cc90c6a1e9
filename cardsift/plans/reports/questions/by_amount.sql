-- Are larger payments riskier? An unknown amount falls in the top band.
SELECT
  CASE
    WHEN amount < 500 THEN '1. <500'
    WHEN amount < 2000 THEN '2. 500-1999'
    WHEN amount < 5000 THEN '3. 2000-4999'
    WHEN amount < 10000 THEN '4. 5000-9999'
    ELSE '5. 10000+'
  END AS amount_band,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1
ORDER BY amount_band
