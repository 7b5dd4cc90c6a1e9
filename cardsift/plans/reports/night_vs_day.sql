WITH periods AS (
  SELECT coalesce(hour(transaction_ts) NOT BETWEEN 5 AND 22, false) AS night, is_fraud
  FROM card_txns
)
SELECT
  count(*) FILTER (night) AS night_txns,
  count(*) FILTER (NOT night) AS day_txns,
  100 * night_txns / nullif(count(*), 0) AS night_share_pct,
  100 * coalesce(sum(is_fraud) FILTER (night), 0) / nullif(night_txns, 0) AS night_fraud_pct,
  100 * coalesce(sum(is_fraud) FILTER (NOT night), 0) / nullif(day_txns, 0) AS day_fraud_pct,
  night_fraud_pct / nullif(day_fraud_pct, 0) AS night_ratio
FROM periods
