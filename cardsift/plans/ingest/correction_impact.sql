WITH winners AS (
  SELECT *
  FROM txn_corrections
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY corrected_ts DESC, correction_id DESC
  ) = 1
),
fates AS (
  SELECT *, 'kept' AS fate FROM card_txns ANTI JOIN winners USING (transaction_id)
  UNION ALL BY NAME
  SELECT *, 'removed' AS fate FROM card_txns SEMI JOIN winners USING (transaction_id)
  UNION ALL BY NAME
  SELECT *, 'added' AS fate FROM winners
),
losses AS (SELECT *, if(is_fraud = 1, amount::DECIMAL(24, 2), NULL) AS lost FROM fates)
SELECT month(transaction_ts)::INTEGER AS txn_month,
  count(*) FILTER (fate <> 'added') AS txns_before,
  count(*) FILTER (fate <> 'added' AND is_fraud = 1) AS frauds_before,
  coalesce(sum(lost) FILTER (fate <> 'added'), 0)::DOUBLE AS fraud_amount_before,
  count(*) FILTER (fate <> 'removed') AS txns_after,
  count(*) FILTER (fate <> 'removed' AND is_fraud = 1) AS frauds_after,
  coalesce(sum(lost) FILTER (fate <> 'removed'), 0)::DOUBLE AS fraud_amount_after,
  count(*) FILTER (fate = 'removed') AS rows_removed,
  count(*) FILTER (fate = 'added') AS rows_added
FROM losses
GROUP BY txn_month
