WITH keyed AS (
  SELECT 'merchant_category' AS dimension, merchant_category AS segment, * FROM card_txns
  UNION ALL SELECT 'channel', channel, * FROM card_txns
  UNION ALL SELECT 'card_present', card_present::VARCHAR, * FROM card_txns
  UNION ALL SELECT 'customer_state', customer_state, * FROM card_txns
  UNION ALL SELECT 'txn_hour', hour(transaction_ts)::VARCHAR, * FROM card_txns
  UNION ALL SELECT 'txn_month', month(transaction_ts)::VARCHAR, * FROM card_txns
  UNION ALL SELECT 'amount_band',
    CASE
      WHEN amount < 500 THEN '1. <500'
      WHEN amount < 2000 THEN '2. 500-1999'
      WHEN amount < 5000 THEN '3. 2000-4999'
      WHEN amount < 10000 THEN '4. 5000-9999'
      ELSE '5. 10000+'
    END, * FROM card_txns
),
segments AS (
  SELECT dimension, segment, count(*) AS txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns,
    coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0) AS lost
  FROM keyed
  GROUP BY ALL
)
SELECT dimension, segment, txns, fraud_txns, lost::DOUBLE AS fraud_amount,
  100 * txns / sum(txns) OVER whole AS txn_share_pct,
  100 * fraud_txns / nullif(sum(fraud_txns) OVER whole, 0) AS fraud_share_pct,
  (100 * lost)::DOUBLE / nullif(sum(lost) OVER whole, 0)::DOUBLE AS amount_share_pct,
  fraud_share_pct / txn_share_pct AS lift
FROM segments
WINDOW whole AS (PARTITION BY dimension)
