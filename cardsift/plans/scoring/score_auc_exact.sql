WITH scores AS (SELECT * FROM score_log WHERE p IS NOT NULL AND is_fraud IN (0, 1)),
points AS (
  SELECT model, p, count(*) AS txns, sum(is_fraud) AS hits,
    sum(count(*)) OVER (PARTITION BY model ORDER BY p) - (count(*) - 1) / 2 AS mean_rank,
    sum(sum(is_fraud)) OVER from_top / sum(count(*)) OVER from_top AS hit_rate
  FROM scores
  GROUP BY model, p
  WINDOW from_top AS (PARTITION BY model ORDER BY p DESC)
),
steps AS (
  SELECT *, coalesce(lag(hit_rate) OVER (PARTITION BY model ORDER BY p DESC), hit_rate) AS rate_before
  FROM points
),
areas AS (
  SELECT model, sum(txns)::BIGINT AS scored, sum(hits)::BIGINT AS frauds,
    (sum(hits * mean_rank) - frauds * (frauds + 1) / 2) / nullif(frauds * (scored - frauds), 0) AS auc_roc,
    CASE WHEN auc_roc IS NOT NULL THEN sum(hits * (hit_rate + rate_before) / 2) / frauds END AS auc_pr
  FROM steps
  GROUP BY model
)
SELECT *,
  auc_roc IS NOT NULL AND row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model) = 1 AS is_best
FROM areas
