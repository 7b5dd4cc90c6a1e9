SELECT
  is_fraud,
  row_number() OVER (
    PARTITION BY is_fraud
    ORDER BY transaction_ts, transaction_id, card_id, customer_age, customer_state, merchant_id,
      merchant_category, channel, amount, card_present, distance_from_home_km,
      txn_count_24h, minutes_since_last_txn, is_international, amount_vs_card_avg
  )::INTEGER AS rank_in_class,
  transaction_id, merchant_category, channel, amount, distance_from_home_km, txn_count_24h,
  is_international
FROM card_txns
WHERE is_fraud IN (0, 1)
QUALIFY rank_in_class <= if(is_fraud = 1, 2, 3)
