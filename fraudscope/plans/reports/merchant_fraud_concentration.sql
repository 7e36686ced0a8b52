-- merchant_fraud_concentration over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), per_merchant AS (
    SELECT merchant_id, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
    FROM cur WHERE merchant_id IS NOT NULL AND is_fraud IS NOT NULL GROUP BY merchant_id
), ranked_m AS (
    SELECT *, row_number() OVER (ORDER BY fraud_count DESC, merchant_id) AS r FROM per_merchant
), totals AS (
    SELECT count(*) AS merchant_count, sum(fraud_count)::BIGINT AS total_fraud_count,
           ceil(count(*) * 0.05)::BIGINT AS top_merchants FROM per_merchant
)
SELECT merchant_count, top_merchants,
       coalesce((SELECT sum(fraud_count) FROM ranked_m WHERE r <= top_merchants), 0)::BIGINT AS top_fraud_count,
       coalesce(total_fraud_count, 0) AS total_fraud_count,
       coalesce((SELECT sum(fraud_count) FROM ranked_m WHERE r <= top_merchants), 0)::DOUBLE / nullif(total_fraud_count, 0) AS fraud_share
FROM totals
