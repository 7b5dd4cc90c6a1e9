SELECT
  row_number() OVER (ORDER BY transaction_ts NULLS LAST, transaction_id NULLS LAST) AS row_no,
  transaction_ts,
  transaction_id
FROM card_txns
