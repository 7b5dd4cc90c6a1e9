SELECT model, least(floor(p * 10), 9)::INTEGER AS score_band,
  count(*) AS scored,
  count(*) FILTER (is_fraud = 1) AS frauds,
  100 * avg(p) AS predicted_pct,
  100 * frauds / scored AS fraud_pct,
  avg((p - is_fraud) ** 2) AS brier_score
FROM score_log
WHERE p IS NOT NULL AND is_fraud IN (0, 1)
GROUP BY model, score_band
