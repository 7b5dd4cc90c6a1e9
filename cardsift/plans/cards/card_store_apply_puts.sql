WITH winners AS (
  SELECT card_id, cell, cell_value
  FROM card_risk_puts
  WHERE CASE cell
    WHEN 'profile:txns'
      THEN try_cast(regexp_extract(cell_value, '^-?\d+$') AS BIGINT) IS NOT NULL
    WHEN 'profile:fraud_txns'
      THEN try_cast(regexp_extract(cell_value, '^-?\d+$') AS BIGINT) IS NOT NULL
    WHEN 'profile:avg_amount'
      THEN try_cast(regexp_extract(cell_value, '^-?\d+(\.\d+(E-?\d+)?)?$') AS DOUBLE) IS NOT NULL
    WHEN 'profile:max_txn_24h'
      THEN try_cast(regexp_extract(cell_value, '^-?\d+$') AS INTEGER) IS NOT NULL
    WHEN 'profile:risk_flag'
      THEN nullif(cell_value, '') IS NOT NULL
  END
  QUALIFY row_number() OVER (PARTITION BY card_id, cell ORDER BY put_ts DESC, put_id DESC) = 1
),
written AS (
  SELECT card_id, map_from_entries(list((cell, cell_value))) AS cells, count(*) AS cell_count
  FROM winners
  GROUP BY card_id
)
SELECT
  card_id,
  coalesce(cells['profile:txns']::BIGINT, txns) AS txns,
  coalesce(cells['profile:fraud_txns']::BIGINT, fraud_txns) AS fraud_txns,
  coalesce(cells['profile:avg_amount']::DOUBLE, avg_amount) AS avg_amount,
  coalesce(cells['profile:max_txn_24h']::INTEGER, max_txn_24h) AS max_txn_24h,
  coalesce(cells['profile:risk_flag']::VARCHAR, risk_flag) AS risk_flag,
  coalesce(cell_count, 0)::INTEGER AS cells_written
FROM card_risk FULL JOIN written USING (card_id)
