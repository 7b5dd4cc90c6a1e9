WITH deliveries AS (
  SELECT transaction_id AS id, received_ts::DATE AS received_date,
    (epoch_us(received_ts) - epoch_us(transaction_ts)) / 1e6 AS delay
  FROM auth_events
)
SELECT received_date,
  count(DISTINCT id) AS payments,
  count(*) - count(DISTINCT id) AS surplus_copies,
  count(DISTINCT id) FILTER (delay BETWEEN 0 AND 3600) AS on_time,
  count(DISTINCT id) FILTER (delay > 3600) AS late,
  count(DISTINCT id) FILTER (delay < 0) AS early,
  count(DISTINCT id) FILTER (delay IS NULL) AS no_time,
  max(delay) AS max_delay_seconds
FROM deliveries
GROUP BY received_date
