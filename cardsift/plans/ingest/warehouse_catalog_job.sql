WITH lines AS (
  SELECT string_split(line, ',') AS f,
    try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS made
  FROM txn_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
),
declared AS (
  SELECT column_name, ordinal_position::INTEGER AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'card_txns'
),
cells AS (
  SELECT month(made)::INTEGER AS txn_month, declared.*,
    CASE data_type WHEN 'string' THEN nullif(f[column_no], '') WHEN 'timestamp' THEN made::VARCHAR END AS text,
    CASE data_type
      WHEN 'int' THEN try_cast(regexp_extract(f[column_no], '^-?\d+$') AS INTEGER)
      WHEN 'double' THEN try_cast(regexp_extract(f[column_no], '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE)
    END AS number
  FROM lines, declared
)
SELECT relation_name, txn_month, column_name, column_no, data_type, count(*) AS txns,
  count(*) - count(text) - count(number) AS null_values,
  count(DISTINCT text) + count(DISTINCT number) AS distinct_values, min(number) AS min_value, max(number) AS max_value
FROM cells, (VALUES ('raw'), ('loaded')) AS relations (relation_name)
GROUP BY ALL
