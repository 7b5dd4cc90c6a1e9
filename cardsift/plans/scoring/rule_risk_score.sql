WITH weighed AS (
  SELECT transaction_id,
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
)
SELECT transaction_id, 1 / (1 + exp(-log_odds)) AS risk_score
FROM weighed
