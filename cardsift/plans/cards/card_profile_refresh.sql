WITH activity AS (
  SELECT card_id, count(*) AS new_txns, coalesce(sum(is_fraud), 0) AS new_frauds,
    coalesce(sum(amount::DECIMAL(24, 2)), 0) AS spent, count(amount) AS amounts,
    max(txn_count_24h) AS new_max
  FROM card_txns
  WHERE card_id IS NOT NULL
  GROUP BY card_id
),
combined AS (
  SELECT *, (coalesce(fraud_txns, 0) + new_frauds)::BIGINT AS all_frauds,
    coalesce(avg_amount::DECIMAL(18, 2) * txns, 0) + spent AS all_spent,
    if(avg_amount IS NULL, 0, coalesce(txns, 0)) + amounts AS all_amounts
  FROM activity LEFT JOIN card_risk USING (card_id)
)
SELECT
  card_id,
  coalesce(txns, 0) + new_txns AS txns,
  all_frauds AS fraud_txns,
  round((100 * all_spent)::DOUBLE / nullif(all_amounts, 0)) / 100 AS avg_amount,
  greatest(max_txn_24h, new_max) AS max_txn_24h,
  CASE WHEN all_frauds >= 2 THEN 'HIGH' WHEN all_frauds = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM combined
UNION ALL
SELECT * FROM card_risk ANTI JOIN activity USING (card_id)
