WITH timed AS (
  SELECT
    month(transaction_ts) <= 9 AS in_training,
    merchant_category,
    channel,
    is_international::VARCHAR AS is_international,
    txn_count_24h::VARCHAR AS txn_count_24h,
    customer_age::VARCHAR AS customer_age,
    hour(transaction_ts)::VARCHAR AS txn_hour,
    [cut FOR cut IN [500, 2000, 5000, 10000] IF amount < cut]::VARCHAR AS amount_band
  FROM card_txns
  WHERE transaction_ts IS NOT NULL
),
shares AS (
  SELECT feature,
    (count_if(in_training) + 1) / sum(count_if(in_training) + 1) OVER whole AS a,
    (count_if(NOT in_training) + 1) / sum(count_if(NOT in_training) + 1) OVER whole AS b
  FROM timed UNPIVOT INCLUDE NULLS (bucket FOR feature IN (COLUMNS(* EXCLUDE (in_training))))
  GROUP BY feature, bucket
  WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(*) AS buckets, sum((b - a) * ln(b / a)) AS psi, max(abs(b - a)) AS max_shift
FROM shares
GROUP BY feature
