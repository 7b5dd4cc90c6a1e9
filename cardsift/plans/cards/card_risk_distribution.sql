WITH fresh AS (
  SELECT card_id,
    CASE WHEN sum(is_fraud) >= 2 THEN 'HIGH' WHEN sum(is_fraud) = 1 THEN 'MEDIUM' ELSE 'LOW' END
      AS risk_flag
  FROM card_txns
  GROUP BY card_id
)
SELECT risk_flag, count(*) AS cards, (SELECT count(*) FROM fresh) AS distinct_cards
FROM fresh
GROUP BY risk_flag
