WITH per_day AS (
  SELECT transaction_ts::DATE AS txn_date, count(*) AS txns, sum(is_fraud)::BIGINT AS fraud_txns
  FROM card_txns
  GROUP BY ALL
)
SELECT *,
  round(1e2 * sum(fraud_txns) OVER last_week / count(fraud_txns) OVER last_week) / 1e2 AS fraud_7d_avg
FROM per_day
WINDOW last_week AS (ORDER BY txn_date RANGE INTERVAL 6 DAYS PRECEDING)
