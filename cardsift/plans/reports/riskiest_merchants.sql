WITH merchants AS (
  SELECT merchant_id, count(*) AS txns, sum(is_fraud)::BIGINT AS fraud_txns,
    round(1e5 * sum(is_fraud) / count(*)) / 1e3 AS fraud_pct
  FROM card_txns
  GROUP BY ALL
  HAVING txns >= 150
)
SELECT
  row_number() OVER (
    ORDER BY fraud_pct DESC NULLS LAST, fraud_txns DESC NULLS LAST, merchant_id NULLS LAST
  )::INTEGER AS merchant_rank,
  *
FROM merchants
QUALIFY merchant_rank <= 10
