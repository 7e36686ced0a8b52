-- daily_fraud_stats over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(is_fraud) AS total_count,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / nullif(count(is_fraud), 0) AS fraud_rate
FROM cur WHERE timestamp IS NOT NULL GROUP BY 1
