WITH lines AS (
  SELECT *, string_split(line, ',') AS f FROM txn_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
),
parsed AS (
  SELECT
    file_name,
    line_no,
    nullif(f[1], '') AS transaction_id,
    try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS transaction_ts,
    nullif(f[3], '') AS card_id,
    try_cast(regexp_extract(f[4], '^-?\d+$') AS INTEGER) AS customer_age,
    nullif(f[5], '') AS customer_state,
    nullif(f[6], '') AS merchant_id,
    nullif(f[7], '') AS merchant_category,
    nullif(f[8], '') AS channel,
    try_cast(regexp_extract(f[9], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS amount,
    try_cast(regexp_extract(f[10], '^-?\d+$') AS INTEGER) AS card_present,
    try_cast(regexp_extract(f[11], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS distance_from_home_km,
    try_cast(regexp_extract(f[12], '^-?\d+$') AS INTEGER) AS txn_count_24h,
    try_cast(regexp_extract(f[13], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS minutes_since_last_txn,
    try_cast(regexp_extract(f[14], '^-?\d+$') AS INTEGER) AS is_international,
    try_cast(regexp_extract(f[15], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS amount_vs_card_avg,
    try_cast(regexp_extract(f[16], '^-?\d+$') AS INTEGER) AS is_fraud,
    CASE
      WHEN f[1] = 'transaction_id' THEN 'header'
      WHEN len(f) <> 16 THEN 'field_count'
      WHEN (f[2] <> '' AND transaction_ts IS NULL)
        OR (f[4] <> '' AND customer_age IS NULL)
        OR (f[9] <> '' AND amount IS NULL)
        OR (f[10] <> '' AND card_present IS NULL)
        OR (f[11] <> '' AND distance_from_home_km IS NULL)
        OR (f[12] <> '' AND txn_count_24h IS NULL)
        OR (f[13] <> '' AND minutes_since_last_txn IS NULL)
        OR (f[14] <> '' AND is_international IS NULL)
        OR (f[15] <> '' AND amount_vs_card_avg IS NULL)
        OR (f[16] <> '' AND is_fraud IS NULL) THEN 'malformed'
    END AS reject_reason
  FROM lines
)
SELECT file_name, line_no, reject_reason, * EXCLUDE (file_name, line_no, reject_reason)
FROM parsed
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
