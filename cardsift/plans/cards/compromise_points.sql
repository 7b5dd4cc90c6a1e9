WITH first_frauds AS (
  SELECT card_id, min(transaction_ts) AS first_fraud FROM card_txns WHERE is_fraud = 1 GROUP BY card_id
),
merchants AS (
  SELECT merchant_id, count(DISTINCT card_id) AS n,
    count(DISTINCT card_id) FILTER (
      first_fraud > transaction_ts AND first_fraud <= transaction_ts + INTERVAL 30 DAYS
    ) AS hits
  FROM card_txns LEFT JOIN first_frauds USING (card_id)
  WHERE is_fraud = 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
  GROUP BY merchant_id
),
tested AS (
  SELECT *, count(*) OVER () AS tests,
    CASE WHEN hits / n <= r THEN 0 WHEN hits = n THEN -n * log10(r) ELSE
      hits * log10(hits / (n * r)) + (n - hits) * log10((n - hits) / (n * (1 - r)))
      - log10(least(1, (hits + 1) * (1 - r) / (hits + 1 - (n + 1) * r) / sqrt(2 * pi() * hits * (n - hits) / n)))
    END AS evidence
  FROM (SELECT *, sum(hits) OVER () / sum(n) OVER () AS r FROM merchants)
  WHERE n >= 20
)
SELECT merchant_id, n AS cards, hits AS defrauded_cards, 100 * hits / n AS defrauded_pct, 100 * r AS overall_pct,
  round(evidence, 3) AS surprise, evidence > log10(tests / 0.05) AS is_suspect
FROM tested
