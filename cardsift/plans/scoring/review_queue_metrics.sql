WITH scores AS (SELECT * FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)),
placed AS (
  SELECT model, p, row_number() OVER (PARTITION BY model ORDER BY p) AS place,
    count(*) OVER (PARTITION BY model) AS n, unnest([1, 5]) AS queue_pct
  FROM scores
),
cuts AS (
  SELECT model, queue_pct, p AS threshold FROM placed WHERE place = ceil(n * (100 - queue_pct) / 100)
),
queues AS (
  SELECT model, queue_pct, threshold, count(*) AS n, nullif(sum(is_fraud), 0) AS frauds,
    count(*) FILTER (p >= threshold) AS flagged,
    count(*) FILTER (p >= threshold AND is_fraud = 1) AS caught_fraud,
    coalesce(sum(amount::DECIMAL(24, 2)) FILTER (p >= threshold AND is_fraud = 1), 0) AS saved,
    nullif(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0) AS lost
  FROM scores JOIN cuts USING (model)
  GROUP BY ALL
)
SELECT model, queue_pct, threshold, flagged, caught_fraud,
  round(1e4 * caught_fraud / frauds) / 1e2 AS recall_pct,
  round(1e4 * caught_fraud / flagged) / 1e2 AS precision_pct,
  round(1e1 * caught_fraud * n / (flagged * frauds)) / 1e1 AS lift,
  round((1000000 * saved)::DOUBLE / (100 * lost)::DOUBLE) / 1e2 AS fraud_amount_caught_pct
FROM queues
