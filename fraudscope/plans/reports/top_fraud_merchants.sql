-- top_fraud_merchants over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), per_merchant AS (
    SELECT merchant_id, avg(is_fraud) * 100 AS fraud_pct, count(*) AS labelled_count
    FROM cur WHERE merchant_id IS NOT NULL AND is_fraud IS NOT NULL GROUP BY merchant_id
)
SELECT * FROM (
    SELECT merchant_id, fraud_pct, labelled_count,
           row_number() OVER (ORDER BY fraud_pct DESC, merchant_id)::INTEGER AS rank
    FROM per_merchant) WHERE rank <= 10
