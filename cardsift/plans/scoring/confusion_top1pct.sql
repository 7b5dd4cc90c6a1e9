WITH scores AS (SELECT * FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)),
cuts AS (
  SELECT model, p AS threshold
  FROM scores
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY p)
    = ceil(count(*) OVER (PARTITION BY model) * 99 / 100)
)
SELECT model, is_fraud AS actual, (p >= threshold)::INTEGER AS predicted, count(*) AS txns
FROM scores JOIN cuts USING (model)
GROUP BY ALL
