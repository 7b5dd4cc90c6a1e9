WITH fresh AS (
  SELECT card_id,
    CASE WHEN sum(is_fraud) >= 2 THEN 'HIGH' WHEN sum(is_fraud) = 1 THEN 'MEDIUM' ELSE 'LOW' END
      AS risk_flag
  FROM card_txns
  WHERE card_id IS NOT NULL
  GROUP BY card_id
)
SELECT
  if(card_risk.card_id IS NULL, 'ABSENT', card_risk.risk_flag) AS old_flag,
  coalesce(fresh.risk_flag, 'ABSENT') AS new_flag,
  count(*) AS cards
FROM card_risk FULL JOIN fresh ON card_risk.card_id = fresh.card_id
GROUP BY ALL
