-- counts_by_hour over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT hour(timestamp AT TIME ZONE 'UTC')::INTEGER AS hour, is_fraud, count(*) AS row_count
FROM cur WHERE timestamp IS NOT NULL GROUP BY 1, 2
