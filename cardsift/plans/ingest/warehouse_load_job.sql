WITH lines AS (
  SELECT *, string_split(line, ',') AS f FROM txn_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
),
parsed AS (
  SELECT
    try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS transaction_ts,
    nullif(f[3], '') AS card_id,
    try_cast(regexp_extract(f[9], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS amount,
    try_cast(regexp_extract(f[16], '^-?\d+$') AS INTEGER) AS is_fraud
  FROM lines
)
SELECT
  month(transaction_ts)::INTEGER AS txn_month,
  count(*) AS txns,
  count(*) FILTER (is_fraud = 1) AS fraud_txns,
  count(DISTINCT card_id) AS cards,
  coalesce(sum(amount::DECIMAL(24, 2)), 0)::DOUBLE AS total_amount
FROM parsed
GROUP BY ALL
