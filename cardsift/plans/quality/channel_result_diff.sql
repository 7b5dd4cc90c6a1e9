WITH lines AS (SELECT *, string_split(line, ',') AS f FROM txn_lines WHERE trim(line, ' ') <> ''),
parsed AS (
  SELECT
    line_no > 1 AS in_a,
    f[1] NOT IN ('', 'transaction_id') AS in_b,
    nullif(f[8], '') AS channel,
    try_cast(regexp_extract(f[16], '^-?\d+$') AS INTEGER) AS is_fraud
  FROM lines
)
SELECT
  channel,
  nullif(count(*) FILTER (in_a), 0) AS txns_a,
  (sum(is_fraud) FILTER (in_a))::BIGINT AS fraud_txns_a,
  nullif(count(*) FILTER (in_b), 0) AS txns_b,
  (sum(if(is_fraud = 1, 1, 0)) FILTER (in_b))::BIGINT AS fraud_txns_b,
  CASE
    WHEN txns_b IS NULL THEN 'only_a'
    WHEN txns_a IS NULL THEN 'only_b'
    WHEN txns_a = txns_b AND fraud_txns_a = fraud_txns_b THEN 'equal'
    ELSE 'different'
  END AS status
FROM parsed
WHERE in_a OR in_b
GROUP BY channel
