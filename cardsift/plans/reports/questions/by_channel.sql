-- Does it matter how the card is used, and whether it is physically there?
SELECT
  channel,
  card_present,
  count(*) AS txns,
  sum(is_fraud) AS fraud_txns,
  round(100BD * fraud_txns / txns, 3) AS fraud_pct
FROM transactions
GROUP BY 1, 2
ORDER BY fraud_pct DESC, channel NULLS LAST, card_present NULLS LAST
