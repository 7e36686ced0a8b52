-- night_vs_day_fraud over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT avg(is_fraud) FILTER (WHERE hour(timestamp AT TIME ZONE 'UTC') BETWEEN 0 AND 6) AS night_fraud_rate,
       avg(is_fraud) FILTER (WHERE hour(timestamp AT TIME ZONE 'UTC') > 6) AS day_fraud_rate,
       count(*) FILTER (WHERE hour(timestamp AT TIME ZONE 'UTC') BETWEEN 0 AND 6) AS night_count,
       count(*) FILTER (WHERE hour(timestamp AT TIME ZONE 'UTC') > 6) AS day_count
FROM cur WHERE timestamp IS NOT NULL AND is_fraud IS NOT NULL
