WITH answers AS (
  SELECT 'get' AS request, * FROM card_risk WHERE card_id = 'C200000001'
  UNION ALL (SELECT 'first', * FROM card_risk ORDER BY card_id LIMIT 5)
  UNION ALL SELECT 'high', * FROM card_risk WHERE risk_flag = 'HIGH'
)
SELECT *, (SELECT count(*) FROM card_risk) AS store_rows
FROM answers
