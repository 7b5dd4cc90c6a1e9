WITH lines AS (SELECT *, string_split(line, ',') AS f FROM card_risk_lines),
supplied AS (
  SELECT
    f[1] AS card_id,
    try_cast(regexp_extract(f[2], '^-?\d+$') AS BIGINT) AS txns,
    try_cast(regexp_extract(f[3], '^-?\d+$') AS BIGINT) AS fraud_txns,
    try_cast(regexp_extract(f[4], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) AS avg_amount,
    try_cast(regexp_extract(f[5], '^-?\d+$') AS INTEGER) AS max_txn_24h,
    nullif(f[6], '') AS risk_flag
  FROM lines
  WHERE len(f) = 6 AND f[1] NOT IN ('', 'card_id')
    AND (f[2] = '' OR txns IS NOT NULL) AND (f[3] = '' OR fraud_txns IS NOT NULL)
    AND (f[4] = '' OR avg_amount IS NOT NULL) AND (f[5] = '' OR max_txn_24h IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, true AS loaded FROM supplied
UNION ALL
SELECT *, false FROM card_risk ANTI JOIN supplied USING (card_id)
