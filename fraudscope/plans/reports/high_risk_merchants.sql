-- high_risk_merchants over the current version of each transaction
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
)
SELECT merchant_id, tx_count, fraud_count, fraud_rate,
       row_number() OVER (ORDER BY fraud_rate DESC, merchant_id)::INTEGER AS rank
FROM rates WHERE fraud_rate > 0.05 AND tx_count > 100
