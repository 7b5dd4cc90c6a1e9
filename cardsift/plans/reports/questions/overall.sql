-- How much fraud is there, and what does the average payment look like?
WITH payments AS (SELECT is_fraud, try_cast(amount AS DECIMAL(30, 2)) AS rupees FROM transactions)
SELECT
  count(*) AS total_txns,
  sum(is_fraud) AS fraud_txns,
  round(try_divide(100BD * fraud_txns, total_txns), 3) AS fraud_pct,
  zeroifnull(sum(rupees) FILTER (WHERE is_fraud = 1)) AS fraud_amount,
  coalesce(
    round(try_divide(try_cast(sum(rupees) AS DECIMAL(24, 2)), count(rupees)), 2),
    round(try_divide(sum(rupees), count(rupees)), 2)
  ) AS avg_amount
FROM payments
