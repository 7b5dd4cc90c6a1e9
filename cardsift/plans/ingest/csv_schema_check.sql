WITH declared (place, column_name, declared_type) AS (
  VALUES
    (1, 'transaction_id', 'string'),
    (2, 'transaction_ts', 'timestamp'),
    (3, 'card_id', 'string'),
    (4, 'customer_age', 'int'),
    (5, 'customer_state', 'string'),
    (6, 'merchant_id', 'string'),
    (7, 'merchant_category', 'string'),
    (8, 'channel', 'string'),
    (9, 'amount', 'double'),
    (10, 'card_present', 'int'),
    (11, 'distance_from_home_km', 'double'),
    (12, 'txn_count_24h', 'int'),
    (13, 'minutes_since_last_txn', 'double'),
    (14, 'is_international', 'int'),
    (15, 'amount_vs_card_avg', 'double'),
    (16, 'is_fraud', 'int')
),
lines AS (SELECT file_name, string_split(line, ',') AS f FROM txn_lines),
fields AS (
  SELECT file_name, unnest(f) AS field, generate_subscripts(f, 1) AS place
  FROM lines
  WHERE len(f) = 16 AND f[1] <> 'transaction_id'
),
readable AS (
  SELECT file_name, place, count(nullif(field, '')) AS filled,
    count(try_cast(regexp_extract(field, '^-?\d+$') AS INTEGER)) AS ints,
    count(try_cast(regexp_extract(field, '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE)) AS doubles,
    count(try_cast(regexp_extract(field, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP))
      AS times
  FROM fields
  GROUP BY ALL
)
SELECT file_name, column_name, declared_type,
  CASE filled
    WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN doubles THEN 'double' WHEN times THEN 'timestamp'
    ELSE 'string'
  END AS inferred_type,
  filled,
  filled - CASE declared_type
    WHEN 'int' THEN ints WHEN 'double' THEN doubles WHEN 'timestamp' THEN times ELSE filled
  END AS malformed
FROM readable JOIN declared USING (place)
