WITH verdicts AS (
  SELECT
    t.customer_age BETWEEN 18 AND 85 AS customer_age,
    t.customer_state IN ('MH', 'KA', 'DL', 'TN', 'TG', 'GJ', 'WB', 'UP', 'RJ', 'KL') AS customer_state,
    t.merchant_category IN (
      'Grocery', 'Fuel', 'Restaurant', 'Utilities', 'Healthcare', 'Apparel', 'Travel',
      'Electronics', 'Jewelry', 'Gift Cards', 'Entertainment', 'Online Services'
    ) AS merchant_category,
    t.channel IN ('POS', 'Online', 'ATM', 'Contactless') AS channel,
    t.card_present IN (0, 1) AS card_present,
    t.is_international IN (0, 1) AS is_international,
    t.distance_from_home_km >= 0 AS distance_from_home_km,
    t.txn_count_24h >= 1 AS txn_count_24h,
    t.minutes_since_last_txn >= 1 AS minutes_since_last_txn,
    t.amount_vs_card_avg > 0 AS amount_vs_card_avg,
    (t.card_present = 0) = (t.channel = 'Online') AS presence_matches_channel
  FROM card_txns AS t
),
counts AS (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] AS '\0' FROM verdicts)
SELECT rule_name, counted[1] AS checked, counted[2] AS violations
FROM counts UNPIVOT (counted FOR rule_name IN (COLUMNS(*)))
