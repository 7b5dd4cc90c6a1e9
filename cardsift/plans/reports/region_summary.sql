SELECT
  CASE
    WHEN customer_state IN ('MH', 'GJ', 'RJ') THEN 'West'
    WHEN customer_state IN ('KA', 'TN', 'TG', 'KL') THEN 'South'
    WHEN customer_state IN ('DL', 'UP') THEN 'North'
    WHEN customer_state = 'WB' THEN 'East'
  END AS region,
  count(*) AS txns,
  sum(is_fraud)::BIGINT AS fraud_txns,
  round(1e5 * sum(is_fraud) / count(is_fraud)) / 1e3 AS fraud_pct
FROM card_txns
GROUP BY ALL
