WITH totals AS (
  SELECT
    count(*) AS total_txns,
    sum(is_fraud)::BIGINT AS fraud_txns,
    round(1e5 * sum(is_fraud) / count(*)) / 1e3 AS fraud_pct,
    coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_amount,
    round((100 * sum(amount::DECIMAL(24, 2)))::DOUBLE / count(amount)) / 100 AS avg_amount
  FROM card_txns
)
SELECT *,
  fraud_amount / nullif(fraud_txns, 0) AS avg_fraud_amount,
  avg_fraud_amount / nullif(avg_amount, 0) AS ticket_ratio
FROM totals
