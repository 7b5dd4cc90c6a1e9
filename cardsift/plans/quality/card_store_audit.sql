WITH verdicts AS (
  SELECT
    list_count([txns, fraud_txns, avg_amount, max_txn_24h, len(risk_flag)]) = 5 AS all_cells_written,
    risk_flag IN ('LOW', 'MEDIUM', 'HIGH') AS known_flag,
    CASE WHEN known_flag AND fraud_txns IS NOT NULL THEN
      risk_flag = CASE WHEN fraud_txns >= 2 THEN 'HIGH' WHEN fraud_txns = 1 THEN 'MEDIUM' ELSE 'LOW' END
    END AS flag_matches_frauds,
    fraud_txns <= txns AS frauds_within_txns,
    avg_amount > 0 AS positive_average
  FROM card_risk
),
counts AS (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] AS '\0' FROM verdicts)
SELECT rule_name, counted[1] AS checked, counted[2] AS violations
FROM counts UNPIVOT (counted FOR rule_name IN (COLUMNS(*)))
