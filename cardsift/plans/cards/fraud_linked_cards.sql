WITH RECURSIVE frauds AS (
  SELECT card_id, min(card_id) OVER (PARTITION BY merchant_id, transaction_ts::DATE) AS hub
  FROM card_txns
  WHERE is_fraud = 1 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
),
links (a, b) AS (SELECT card_id, hub FROM frauds UNION SELECT hub, card_id FROM frauds),
-- Only a card without a lower neighbour can name a case, and it reaches only higher cards.
reached (origin, card_id) AS (
  SELECT a, a FROM links GROUP BY a HAVING min(b) >= a
  UNION
  SELECT origin, b FROM reached JOIN links ON a = card_id WHERE b > origin
),
members AS (SELECT card_id, min(origin) AS case_id FROM reached GROUP BY card_id)
SELECT card_id, case_id,
  count(*) OVER (PARTITION BY case_id) AS case_cards,
  (sum(count(*)) OVER (PARTITION BY case_id))::BIGINT AS case_frauds
FROM members JOIN frauds USING (card_id)
GROUP BY card_id, case_id
