WITH verdicts AS (
  SELECT transaction_id, is_fraud AS label, labelled_ts FROM label_events
  WHERE transaction_id IS NOT NULL AND is_fraud IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_ts DESC, label_id DESC) = 1
)
SELECT transaction_id, transaction_ts, card_id, amount, label, labelled_ts,
  CASE WHEN is_payment IS NULL THEN 'orphan' WHEN label IS NULL THEN 'waiting' ELSE 'labelled' END AS status
FROM (SELECT *, true AS is_payment FROM card_txns) FULL JOIN verdicts USING (transaction_id)
