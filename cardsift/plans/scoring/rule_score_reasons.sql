WITH weighed AS (
  SELECT transaction_id, map {
    'channel': CASE channel WHEN 'Online' THEN 0.9e0 WHEN 'ATM' THEN 0.5e0 END,
    'category': CASE merchant_category
        WHEN 'Travel' THEN 0.5e0 WHEN 'Electronics' THEN 0.9e0 WHEN 'Jewelry' THEN 1.2e0
        WHEN 'Gift Cards' THEN 1.5e0 WHEN 'Entertainment' THEN 0.1e0 WHEN 'Online Services' THEN 0.4e0
      END,
    'night': if(hour(transaction_ts) NOT BETWEEN 5 AND 22, 0.9e0, 0),
    'overspend': if(amount_vs_card_avg > 1, 1.3e0 * ln(1 + 2 * (amount_vs_card_avg - 1)), 0),
    'size': if(amount > 0, 0.45e0 * ln(1 + amount / 1000), 0),
    'distance': 0.012e0 * least(coalesce(distance_from_home_km, 0), 250),
    'international': 1.4e0 * is_international,
    'extra_txns': 0.55e0 * (txn_count_24h - 3e0),
    'rapid_repeat': if(minutes_since_last_txn < 5, 1.1e0, 0)
  } AS parts
  FROM card_txns
),
ranked AS (
  SELECT transaction_id,
    list_sort([{'lack': -part.value, 'name': part.key} FOR part IN map_entries(parts) IF part.value > 0]) AS reasons
  FROM weighed
)
SELECT transaction_id,
  reasons[1].name AS reason_1, -reasons[1].lack AS log_odds_1,
  reasons[2].name AS reason_2, -reasons[2].lack AS log_odds_2,
  reasons[3].name AS reason_3, -reasons[3].lack AS log_odds_3
FROM ranked
