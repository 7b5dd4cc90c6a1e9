WITH scores AS (SELECT * FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)),
queues AS (
  SELECT model, p AS threshold,
    (sum(count(*)) OVER (PARTITION BY model ORDER BY p DESC))::BIGINT AS flagged,
    (sum(sum(is_fraud)) OVER (PARTITION BY model ORDER BY p DESC))::BIGINT AS caught_fraud,
    sum(count(*)) OVER (PARTITION BY model) AS n,
    sum(sum(is_fraud)) OVER (PARTITION BY model) AS frauds
  FROM scores
  GROUP BY model, p
),
targets AS (SELECT *, unnest(range(10, 101, 10))::INTEGER AS target_pct FROM queues WHERE frauds > 0)
SELECT model, target_pct, threshold, flagged, caught_fraud,
  100 * flagged / n AS queue_share_pct, 100 * caught_fraud / flagged AS precision_pct
FROM targets
WHERE 100 * caught_fraud >= frauds * target_pct
QUALIFY row_number() OVER (PARTITION BY model, target_pct ORDER BY threshold DESC) = 1
