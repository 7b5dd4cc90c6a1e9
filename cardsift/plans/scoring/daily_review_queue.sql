WITH candidates AS (
  SELECT model, transaction_ts::DATE AS txn_date, transaction_id, max(p) AS p
  FROM score_log
  WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND p IS NOT NULL
  GROUP BY ALL
)
SELECT model, txn_date,
  row_number() OVER (PARTITION BY model, txn_date ORDER BY p DESC, transaction_id) AS queue_rank,
  transaction_id, p,
  count(*) OVER (PARTITION BY model, txn_date) AS day_txns
FROM candidates
QUALIFY queue_rank <= ceil(day_txns / 100)
