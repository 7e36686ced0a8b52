-- merchant_risk_tiers over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), rates AS (
    SELECT merchant_id, count(*) AS tx_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
           round_even((sum(is_fraud) * 10000)::DOUBLE / nullif(count(is_fraud), 0), 0) / 10000 AS fraud_rate
    FROM cur WHERE merchant_id IS NOT NULL GROUP BY merchant_id
), tiers(tier, tier_order, lo, hi) AS (
    VALUES ('Very Low', 1, 0.0, 0.01), ('Low', 2, 0.01, 0.02), ('Medium', 3, 0.02, 0.05),
           ('High', 4, 0.05, 0.10), ('Very High', 5, 0.10, 1.0)
), counted AS (
    SELECT t.tier, t.tier_order, count(r.merchant_id) AS merchant_count
    FROM tiers t LEFT JOIN rates r ON r.fraud_rate > t.lo AND r.fraud_rate <= t.hi
    GROUP BY 1, 2
)
SELECT tier, merchant_count, merchant_count::DOUBLE / nullif(sum(merchant_count) OVER (), 0) AS share
FROM counted
