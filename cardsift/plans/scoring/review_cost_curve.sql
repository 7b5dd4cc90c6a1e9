WITH scores AS (
  SELECT model, p, count(*) OVER (PARTITION BY model) AS n, row_number() OVER (PARTITION BY model ORDER BY p) AS place,
    count(*) OVER queue AS flagged, sum(is_fraud) OVER queue AS caught,
    sum(CASE WHEN is_fraud = 1 AND amount > 0 THEN amount::DECIMAL(24, 2) ELSE 0 END) OVER queue AS saved
  FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)
  WINDOW queue AS (PARTITION BY model ORDER BY p DESC)
),
best AS (
  SELECT model, p AS best_threshold, flagged AS best_flagged, saved - 250 * flagged AS net FROM scores
  WHERE net > 0 QUALIFY row_number() OVER (PARTITION BY model ORDER BY net DESC, flagged) = 1
),
places AS (
  SELECT model, queue_pct, greatest(1, (n * (100 - queue_pct) + 99) // 100) AS place
  FROM (SELECT DISTINCT model, n FROM scores), range(1, 101) AS percents (queue_pct)
)
SELECT model, queue_pct::INTEGER AS queue_pct, p AS threshold, flagged, caught::BIGINT AS caught_fraud,
  saved::DOUBLE AS saved_amount, (saved - 250 * flagged)::DOUBLE AS net_saving,
  best_threshold, coalesce(best_flagged, 0) AS best_flagged, coalesce(net, 0)::DOUBLE AS best_net_saving
FROM places JOIN scores USING (model, place) LEFT JOIN best USING (model)
