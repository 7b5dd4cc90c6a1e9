WITH payments AS (SELECT DISTINCT * FROM auth_events WHERE transaction_ts IS NOT NULL),
per_day AS (
  SELECT transaction_ts::DATE AS txn_date, count(*) AS txns, count(*) FILTER (is_fraud = 1) AS fraud_txns
  FROM payments
  GROUP BY ALL
)
SELECT *,
  round(1e2 * sum(fraud_txns) OVER last_week / count(fraud_txns) OVER last_week) / 1e2 AS fraud_7d_avg
FROM per_day
WINDOW last_week AS (ORDER BY txn_date RANGE INTERVAL 6 DAYS PRECEDING)
