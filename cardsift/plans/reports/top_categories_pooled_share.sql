WITH categories AS (
  SELECT merchant_category, count(*) AS txns, coalesce(sum(is_fraud), 0) AS frauds,
    coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0) AS lost
  FROM card_txns
  GROUP BY ALL
)
SELECT
  (row_number() OVER so_far)::INTEGER AS category_rank,
  merchant_category,
  100 * sum(txns) OVER so_far / sum(txns) OVER () AS pooled_txn_pct,
  100 * sum(frauds) OVER so_far / nullif(sum(frauds) OVER (), 0) AS pooled_fraud_pct,
  (100 * sum(lost) OVER so_far)::DOUBLE / nullif(sum(lost) OVER (), 0)::DOUBLE AS pooled_amount_pct
FROM categories
WINDOW so_far AS (ORDER BY round(1e5 * frauds / txns) DESC, merchant_category NULLS LAST)
QUALIFY category_rank <= 3
