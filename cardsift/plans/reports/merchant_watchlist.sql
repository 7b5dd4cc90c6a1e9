WITH labelled AS (SELECT * FROM card_txns WHERE is_fraud IN (0, 1)),
merchants AS (
  SELECT merchant_id, count(*) AS n, sum(is_fraud)::BIGINT AS frauds, frauds / n AS r, 1.96e0 AS z
  FROM labelled
  WHERE merchant_id IS NOT NULL
  GROUP BY merchant_id
)
SELECT merchant_id, n AS txns, frauds AS fraud_txns, 100 * frauds / n AS fraud_pct,
  100 * ((r + z * z / (2 * n) - z * sqrt(r * (1 - r) / n + z * z / (4 * n * n))) / (1 + z * z / n))
    AS lower_pct,
  (SELECT 100 * sum(is_fraud) / count(*) FROM labelled) AS overall_pct
FROM merchants
WHERE n >= 150 AND frauds > 0 AND lower_pct > overall_pct
