SELECT
  transaction_id,
  count(*) AS copies,
  count(DISTINCT whole_row) AS versions,
  min(transaction_ts) AS first_ts,
  max(transaction_ts) AS last_ts
FROM card_txns AS whole_row
GROUP BY transaction_id
HAVING copies > 1
