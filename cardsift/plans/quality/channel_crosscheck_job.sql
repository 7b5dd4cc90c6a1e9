WITH lines AS (SELECT string_split(line, ',') AS f FROM txn_lines WHERE trim(line, ' ') <> ''),
parsed AS (
  SELECT
    nullif(f[8], '') AS channel,
    try_cast(regexp_extract(f[9], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS amount,
    try_cast(regexp_extract(f[16], '^-?\d+$') AS INTEGER) AS is_fraud
  FROM lines
  WHERE f[1] NOT IN ('', 'transaction_id')
)
SELECT channel, count(*) AS txns, count(*) FILTER (is_fraud = 1) AS fraud_txns,
  (sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1))::DOUBLE AS fraud_amount
FROM parsed
GROUP BY channel
