WITH keyed AS (
  SELECT 'category' AS finding, merchant_category AS segment, is_fraud FROM card_txns
  UNION ALL SELECT 'channel', channel || '/' || card_present, is_fraud FROM card_txns
  UNION ALL SELECT 'period', if(hour(transaction_ts) NOT BETWEEN 5 AND 22, 'night', 'day'), is_fraud
    FROM card_txns WHERE transaction_ts IS NOT NULL
  UNION ALL SELECT 'combination',
    is_international || '/' || CASE WHEN txn_count_24h >= 5 THEN 'HIGH_VELOCITY' ELSE 'NORMAL' END,
    is_fraud FROM card_txns
),
segments AS (
  SELECT finding, segment, count(*) AS txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns,
    100 * fraud_txns / txns AS fraud_pct
  FROM keyed
  WHERE segment IS NOT NULL
  GROUP BY finding, segment
  HAVING txns >= 150
)
SELECT *, fraud_pct / (SELECT 100 * nullif(sum(is_fraud), 0) / count(*) FROM card_txns) AS lift
FROM segments
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY fraud_pct DESC, segment) = 1
