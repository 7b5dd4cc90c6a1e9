WITH used AS (
  SELECT *, if(month(transaction_ts) <= 9, 'train', 'test') AS split_name,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
  FROM card_txns
  WHERE is_fraud IN (0, 1) AND transaction_ts IS NOT NULL
),
training AS (SELECT * FROM used WHERE split_name = 'train'),
frequencies (block, category, train_rows) AS (
  SELECT 1, merchant_category, count(*) FROM training GROUP BY merchant_category
  UNION ALL SELECT 2, channel, count(*) FROM training GROUP BY channel
),
with_slots AS (
  SELECT *, (
    SELECT list({'block': block, 'category': category} ORDER BY block, train_rows DESC, category)
    FROM frequencies
    WHERE category IS NOT NULL
  ) AS slots
  FROM used
)
SELECT transaction_id, split_name, is_fraud,
  if(
    split_name = 'train' AND is_fraud = 1,
    (SELECT (count(*) - sum(is_fraud)) / sum(is_fraud) FROM training),
    1
  ) AS weight,
  list_concat(
    [
      coalesce(log_amount, (SELECT avg(log_amount) FROM training), 0),
      coalesce(card_present, (SELECT avg(card_present) FROM training), 0),
      coalesce(distance_from_home_km, (SELECT avg(distance_from_home_km) FROM training), 0),
      coalesce(txn_count_24h, (SELECT avg(txn_count_24h) FROM training), 0),
      coalesce(minutes_since_last_txn, (SELECT avg(minutes_since_last_txn) FROM training), 0),
      coalesce(is_international, (SELECT avg(is_international) FROM training), 0),
      coalesce(amount_vs_card_avg, (SELECT avg(amount_vs_card_avg) FROM training), 0),
      if(hour(transaction_ts) NOT BETWEEN 5 AND 22, 1, 0),
      if(minutes_since_last_txn < 5, 1, 0),
      if(txn_count_24h >= 5, 1, 0),
      coalesce(customer_age, (SELECT avg(customer_age) FROM training), 0)
    ],
    [if(slot.category = if(slot.block = 1, merchant_category, channel), 1, 0) FOR slot IN slots]
  )::DOUBLE[] AS features
FROM with_slots
