-- customer_timeline
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), t AS (
    SELECT *, epoch_us(timestamp) AS us FROM cur WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), g AS (
    SELECT *, (us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id)) / 3.6e9 AS hours_since_last FROM t
)
SELECT customer_id, transaction_id, timestamp, amount,
       row_number() OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS seq
FROM t
