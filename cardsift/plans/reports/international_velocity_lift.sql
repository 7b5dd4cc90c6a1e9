WITH signals AS (
  SELECT
    is_international,
    CASE WHEN txn_count_24h >= 5 THEN 'HIGH_VELOCITY' ELSE 'NORMAL' END AS velocity_flag,
    count(*) AS txns,
    sum(is_fraud)::BIGINT AS fraud_txns,
    round(1e5 * sum(is_fraud) / count(*)) / 1e3 AS fraud_pct
  FROM card_txns
  GROUP BY ALL
)
SELECT *,
  fraud_txns / txns / (SELECT nullif(sum(is_fraud), 0) / count(*) FROM card_txns) AS lift,
  fraud_txns / txns / (
    SELECT nullif(fraud_txns, 0) / txns FROM signals
    WHERE is_international = 0 AND velocity_flag = 'NORMAL'
  ) AS times_baseline
FROM signals
