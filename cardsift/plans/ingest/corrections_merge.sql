WITH winners AS (
  SELECT * EXCLUDE (corrected_ts)
  FROM txn_corrections
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY corrected_ts DESC, correction_id DESC
  ) = 1
),
merged AS (
  SELECT * FROM card_txns ANTI JOIN winners USING (transaction_id)
  UNION ALL BY NAME
  SELECT * FROM winners
)
SELECT * EXCLUDE (correction_id), month(transaction_ts)::INTEGER AS txn_month, correction_id
FROM merged
