WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM card_txns),
per_column AS (UNPIVOT gaps ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT 'records' AS metric, count(*) AS metric_value FROM card_txns
UNION ALL SELECT 'null:' || column_name, missing FROM per_column
UNION ALL SELECT 'null_values', sum(missing)::BIGINT FROM per_column
UNION ALL SELECT 'nonpositive_amounts', count(*) FROM card_txns WHERE amount <= 0
UNION ALL SELECT 'invalid_labels', count(*) FROM card_txns WHERE is_fraud NOT IN (0, 1)
UNION ALL SELECT 'duplicate_ids', coalesce(sum(copies - 1), 0)::BIGINT
  FROM (SELECT count(*) AS copies FROM card_txns GROUP BY transaction_id)
