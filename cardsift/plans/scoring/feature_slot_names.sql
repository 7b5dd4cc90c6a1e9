WITH training AS (SELECT * FROM card_txns WHERE is_fraud IN (0, 1) AND month(transaction_ts) <= 9),
numbers AS (
  SELECT [
    'log_amount', 'card_present', 'distance_from_home_km', 'txn_count_24h', 'minutes_since_last_txn',
    'is_international', 'amount_vs_card_avg', 'is_night', 'rapid_repeat', 'high_velocity', 'customer_age'
  ] AS features
),
slots (block, feature, train_rows) AS (
  SELECT generate_subscripts(features, 1), unnest(features), NULL FROM numbers
  UNION ALL SELECT 12, 'merchant_category=' || merchant_category, count(*) FROM training GROUP BY ALL
  UNION ALL SELECT 13, 'channel=' || channel, count(*) FROM training GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY block, train_rows DESC, feature) - 1)::INTEGER AS slot,
  feature, train_rows
FROM slots
WHERE feature IS NOT NULL
