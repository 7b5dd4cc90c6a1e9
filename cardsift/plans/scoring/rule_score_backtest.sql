WITH weighed AS (
  SELECT is_fraud, amount,
    -8.3::DOUBLE
    + CASE channel WHEN 'Online' THEN 0.9 WHEN 'ATM' THEN 0.5 ELSE 0 END
    + CASE merchant_category
        WHEN 'Grocery' THEN -0.6 WHEN 'Fuel' THEN -0.2 WHEN 'Restaurant' THEN -0.4
        WHEN 'Utilities' THEN -0.8 WHEN 'Healthcare' THEN -0.7 WHEN 'Apparel' THEN 0
        WHEN 'Travel' THEN 0.5 WHEN 'Electronics' THEN 0.9 WHEN 'Jewelry' THEN 1.2
        WHEN 'Gift Cards' THEN 1.5 WHEN 'Entertainment' THEN 0.1 WHEN 'Online Services' THEN 0.4
        ELSE 0
      END
    + if(hour(transaction_ts) NOT BETWEEN 5 AND 22, 0.9, 0)
    + if(amount_vs_card_avg > 1, 1.3 * ln(1 + 2 * (amount_vs_card_avg - 1)), 0)
    + if(amount > 0, 0.45 * ln(1 + amount / 1000), 0)
    + 0.012 * least(coalesce(distance_from_home_km, 0), 250)
    + 1.4 * coalesce(is_international, 0)::DOUBLE
    + if(txn_count_24h > 3, 0.55 * (txn_count_24h - 3)::DOUBLE, 0)
    + if(minutes_since_last_txn < 5, 1.1, 0) AS log_odds
  FROM card_txns
  WHERE is_fraud IN (0, 1) AND month(transaction_ts) >= 10
),
scores AS (SELECT 'rules' AS model, round(1 / (1 + exp(-log_odds)), 9) AS p, * FROM weighed),
placed AS (
  SELECT model, p, row_number() OVER (PARTITION BY model ORDER BY p) AS place,
    count(*) OVER (PARTITION BY model) AS n, unnest([1, 5]) AS queue_pct
  FROM scores
),
cuts AS (
  SELECT model, queue_pct, p AS threshold FROM placed WHERE place = ceil(n * (100 - queue_pct) / 100)
),
queues AS (
  SELECT model, queue_pct, threshold, count(*) AS n, nullif(sum(is_fraud), 0) AS frauds,
    count(*) FILTER (p >= threshold) AS flagged,
    count(*) FILTER (p >= threshold AND is_fraud = 1) AS caught_fraud,
    coalesce(sum(amount::DECIMAL(24, 2)) FILTER (p >= threshold AND is_fraud = 1), 0) AS saved,
    nullif(sum(amount::DECIMAL(24, 2)) FILTER (is_fraud = 1), 0) AS lost
  FROM scores JOIN cuts USING (model)
  GROUP BY ALL
)
SELECT queue_pct, threshold, flagged, caught_fraud,
  round(1e4 * caught_fraud / frauds) / 1e2 AS recall_pct,
  round(1e4 * caught_fraud / flagged) / 1e2 AS precision_pct,
  round(1e1 * caught_fraud * n / (flagged * frauds)) / 1e1 AS lift,
  round((1000000 * saved)::DOUBLE / (100 * lost)::DOUBLE) / 1e2 AS fraud_amount_caught_pct
FROM queues
