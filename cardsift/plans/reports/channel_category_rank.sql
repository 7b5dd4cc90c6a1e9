WITH rates AS (
  SELECT channel, merchant_category, count(*) AS txns,
    round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct
  FROM card_txns
  GROUP BY ALL
)
SELECT *,
  row_number() OVER (
    PARTITION BY channel ORDER BY fraud_pct DESC NULLS LAST, merchant_category NULLS LAST
  )::INTEGER AS rank_in_channel
FROM rates
QUALIFY rank_in_channel <= 3
