WITH lines AS (
  SELECT *, string_split(line, ',') AS f FROM txn_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
),
parsed AS (
  SELECT
    file_name || ':' || line_no AS origin,
    try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS transaction_ts,
    nullif(f[3], '') AS card_id,
    try_cast(regexp_extract(f[4], '^-?\d+$') AS INTEGER) AS customer_age,
    nullif(f[5], '') AS customer_state,
    nullif(f[7], '') AS merchant_category,
    nullif(f[8], '') AS channel,
    try_cast(regexp_extract(f[9], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS amount,
    try_cast(regexp_extract(f[16], '^-?\d+$') AS INTEGER) AS is_fraud
  FROM lines
),
keyed AS (
  SELECT
    is_fraud,
    origin AS processed,
    card_id AS card_risk_profile,
    merchant_category AS category_summary,
    channel AS channel_summary,
    customer_state AS state_summary,
    hour(transaction_ts)::VARCHAR AS hour_summary,
    month(transaction_ts)::VARCHAR AS month_summary,
    transaction_ts::DATE::VARCHAR AS daily_trend,
    [cut FOR cut IN [500, 2000, 5000, 10000] IF amount < cut]::VARCHAR AS amount_band_summary,
    [cut FOR cut IN [25, 35, 50, 65] IF customer_age < cut]::VARCHAR AS age_summary,
    CASE
      WHEN customer_state IN ('MH', 'GJ', 'RJ') THEN 'West'
      WHEN customer_state IN ('KA', 'TN', 'TG', 'KL') THEN 'South'
      WHEN customer_state IN ('DL', 'UP') THEN 'North'
      WHEN customer_state = 'WB' THEN 'East'
    END AS region_summary
  FROM parsed
),
output_rows AS (
  SELECT output_name, count(*) AS txns, sum(is_fraud) AS fraud_txns
  FROM keyed UNPIVOT INCLUDE NULLS (row_key FOR output_name IN (COLUMNS(* EXCLUDE (is_fraud))))
  GROUP BY output_name, row_key
  UNION ALL
  SELECT 'channel_category_rank', count(*), NULL
  FROM parsed
  GROUP BY channel, merchant_category
  QUALIFY row_number() OVER (
    PARTITION BY channel
    ORDER BY round(1e5 * sum(is_fraud) / count(is_fraud)) DESC NULLS LAST, merchant_category NULLS LAST
  ) <= 3
)
SELECT output_name, count(*) AS row_count, sum(txns)::BIGINT AS txns,
  sum(fraud_txns)::BIGINT AS fraud_txns
FROM output_rows
GROUP BY output_name
