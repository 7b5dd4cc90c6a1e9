WITH scores AS (SELECT * FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)),
cuts AS (
  SELECT model, p AS threshold
  FROM scores
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY p) = ceil(count(*) OVER (PARTITION BY model) * 99 / 100)
),
queued AS (
  SELECT string_agg(DISTINCT model, '+' ORDER BY model) AS flagged_by,
    count(DISTINCT model)::INTEGER AS models, max(is_fraud) AS is_fraud
  FROM scores JOIN cuts USING (model)
  WHERE p >= threshold AND transaction_id IS NOT NULL
  GROUP BY transaction_id
)
SELECT flagged_by, models, count(*) AS txns, count(*) FILTER (is_fraud = 1) AS frauds,
  100 * frauds / txns AS precision_pct
FROM queued
GROUP BY flagged_by, models
