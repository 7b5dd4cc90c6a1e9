WITH placed AS (SELECT * FROM card_txns WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL),
verdicts AS (
  SELECT transaction_id, labelled_ts, arg_max(is_fraud, label_id) AS label
  FROM label_events WHERE is_fraud IN (0, 1) AND transaction_id IS NOT NULL GROUP BY ALL
),
history AS (
  SELECT moment.transaction_ts AS as_of, earlier.*
  FROM (SELECT DISTINCT card_id, transaction_ts FROM placed) AS moment
  JOIN placed AS earlier ON earlier.card_id = moment.card_id AND earlier.transaction_ts < moment.transaction_ts
),
profiles AS (
  SELECT card_id, as_of AS transaction_ts, count(*) AS n, count(*) FILTER (label = 1) AS frauds,
    sum((amount::DECIMAL(24, 2) * 100)::HUGEINT) AS paise, count(amount) AS amounts, max(txn_count_24h) AS max_txn_24h
  FROM history ASOF LEFT JOIN verdicts ON history.transaction_id = verdicts.transaction_id AND as_of > labelled_ts
  GROUP BY ALL
)
SELECT transaction_id, card_id, transaction_ts, coalesce(n, 0) AS txns, coalesce(frauds, 0) AS fraud_txns,
  sign(paise) * ((2 * abs(paise) + amounts) // (2 * amounts)) / 100 AS avg_amount, max_txn_24h,
  CASE WHEN frauds >= 2 THEN 'HIGH' WHEN frauds = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_flag
FROM placed LEFT JOIN profiles USING (card_id, transaction_ts)
