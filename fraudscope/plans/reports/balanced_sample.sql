-- balanced_sample over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), lab AS (SELECT * FROM cur WHERE is_fraud IS NOT NULL
), gen AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || transaction_id), transaction_id) AS r FROM lab WHERE is_fraud = 0
)
SELECT transaction_id, customer_id, merchant_id, timestamp, amount, is_fraud FROM lab WHERE is_fraud = 1
UNION ALL
SELECT transaction_id, customer_id, merchant_id, timestamp, amount, is_fraud FROM gen
WHERE r <= (SELECT count(*) FROM lab WHERE is_fraud = 1)
