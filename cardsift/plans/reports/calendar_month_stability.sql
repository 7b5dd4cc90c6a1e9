WITH per_month AS (
  SELECT date_trunc('month', transaction_ts)::DATE AS month_start, count(*) AS txns,
    sum(is_fraud)::BIGINT AS fraud_txns,
    round(1e5 * sum(is_fraud) / count(*)) / 1e3 AS fraud_pct
  FROM card_txns
  WHERE transaction_ts IS NOT NULL
  GROUP BY ALL
)
SELECT *, min(fraud_pct) OVER () AS min_fraud_pct, max(fraud_pct) OVER () AS max_fraud_pct
FROM per_month
