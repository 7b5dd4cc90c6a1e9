WITH keyed AS (
  SELECT 'Q1' AS query_name, NULL::VARCHAR AS key1, NULL::VARCHAR AS key2, * FROM card_txns
  UNION ALL SELECT 'Q2', merchant_category, NULL, * FROM card_txns
  UNION ALL SELECT 'Q3', channel, card_present::VARCHAR, * FROM card_txns
  UNION ALL SELECT 'Q4', hour(transaction_ts)::VARCHAR, NULL, * FROM card_txns
  UNION ALL SELECT 'Q5',
    CASE
      WHEN amount < 500 THEN '1. <500'
      WHEN amount < 2000 THEN '2. 500-1999'
      WHEN amount < 5000 THEN '3. 2000-4999'
      WHEN amount < 10000 THEN '4. 5000-9999'
      ELSE '5. 10000+'
    END, NULL, * FROM card_txns
  UNION ALL SELECT 'Q6', month(transaction_ts)::VARCHAR, NULL, * FROM card_txns
  UNION ALL SELECT 'Q7', is_international::VARCHAR,
    CASE WHEN txn_count_24h >= 5 THEN 'HIGH_VELOCITY' ELSE 'NORMAL' END, * FROM card_txns
  UNION ALL SELECT 'Q8', merchant_id, NULL, * FROM card_txns
),
answers AS (
  SELECT query_name, key1, key2, count(*) AS txns, sum(is_fraud)::BIGINT AS fraud_txns,
    round(1e5 * sum(is_fraud) / count(*)) / 1e3 AS fraud_pct,
    CASE WHEN query_name IN ('Q1', 'Q2') THEN
      coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE
    END AS fraud_amount,
    CASE WHEN query_name = 'Q1' THEN
      round((100 * sum(amount::DECIMAL(24, 2)))::DOUBLE / count(amount)) / 100
    END AS avg_amount
  FROM keyed
  GROUP BY query_name, key1, key2
  UNION ALL
  SELECT 'Q1', NULL, NULL, 0, NULL, NULL, 0, NULL WHERE NOT EXISTS (SELECT * FROM card_txns)
)
SELECT *
FROM answers
WHERE query_name <> 'Q8' OR txns >= 150
QUALIFY query_name <> 'Q8' OR row_number() OVER (
  PARTITION BY query_name
  ORDER BY fraud_pct DESC NULLS LAST, fraud_txns DESC NULLS LAST, key1 NULLS LAST
) <= 10
