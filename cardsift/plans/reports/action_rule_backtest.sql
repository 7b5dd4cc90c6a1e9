WITH labelled AS (
  SELECT is_fraud, amount,
    amount >= 5000 AND card_id IS NOT NULL
      AND merchant_category IN ('Gift Cards', 'Jewelry', 'Electronics')
      AND transaction_ts = min(transaction_ts) OVER (PARTITION BY card_id, merchant_category)
      AS is_first,
    channel = 'Online' AND card_present = 0 AS is_online,
    hour(transaction_ts) NOT BETWEEN 5 AND 22 AS is_night,
    is_international = 1 AND txn_count_24h >= 5 AS is_rushed
  FROM card_txns
  WHERE is_fraud IN (0, 1)
),
hits AS (
  SELECT is_fraud, amount, unnest([
    if(is_first, 'first_high_value', NULL),
    if(is_online, 'online_not_present', NULL),
    if(is_night, 'night', NULL),
    if(is_rushed, 'international_velocity', NULL),
    if(is_first OR is_online OR is_night OR is_rushed, 'any', NULL)
  ]) AS rule_name
  FROM labelled
),
rules AS (
  SELECT unnest(['first_high_value', 'online_not_present', 'night', 'international_velocity', 'any'])
    AS rule_name
)
SELECT rule_name, count(is_fraud) AS flagged, count(*) FILTER (is_fraud = 1) AS caught_fraud,
  coalesce(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0)::DOUBLE AS caught_amount,
  100 * caught_fraud / nullif(flagged, 0) AS precision_pct,
  100 * caught_fraud / (SELECT nullif(sum(is_fraud), 0) FROM labelled) AS recall_pct
FROM rules LEFT JOIN hits USING (rule_name)
GROUP BY rule_name
