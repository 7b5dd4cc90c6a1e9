WITH periods AS (
  SELECT
    CASE WHEN transaction_ts IS NULL THEN 'none' WHEN month(transaction_ts) <= 9 THEN 'train' ELSE 'test' END
      AS split_name,
    count(*) AS txns,
    count(*) FILTER (is_fraud IN (0, 1)) AS labelled,
    count(*) FILTER (is_fraud = 1) AS frauds
  FROM card_txns
  GROUP BY ALL
)
SELECT *, round(1e5 * frauds / nullif(labelled, 0)) / 1e3 AS fraud_pct,
  CASE WHEN split_name = 'train' THEN (labelled - frauds) / nullif(frauds, 0) END AS fraud_weight
FROM periods
