WITH made AS (
  SELECT transaction_id, min(transaction_ts)::DATE AS made_on FROM card_txns
  WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY transaction_id
),
verdicts AS (
  SELECT *, first_value(is_fraud) OVER (PARTITION BY transaction_id ORDER BY labelled_ts DESC, label_id DESC) AS label
  FROM label_events WHERE is_fraud IN (0, 1)
),
settled AS (
  SELECT transaction_id, label, min(labelled_ts)::DATE AS known_on FROM verdicts WHERE is_fraud = label GROUP BY ALL
),
delays AS (
  SELECT label, (CASE WHEN label IS NOT NULL THEN greatest(known_on - made_on, 0) END)::INTEGER AS delay_days,
    count(*) AS txns
  FROM made LEFT JOIN settled USING (transaction_id) GROUP BY ALL
),
ranked AS (
  SELECT *, sum(txns) OVER (PARTITION BY label ORDER BY delay_days) AS known, sum(txns) OVER (PARTITION BY label) AS n
  FROM delays
)
SELECT label, delay_days, txns, CASE WHEN label IS NOT NULL THEN 100 * known / n END AS known_pct,
  (SELECT min(delay_days) FROM ranked WHERE label = 1 AND 100 * known >= 95 * n) AS unfit_days
FROM ranked
