-- capped_sample over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT transaction_id, customer_id, merchant_id, timestamp, amount, is_fraud FROM (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || transaction_id), transaction_id) AS r FROM cur
) WHERE r <= 10000
