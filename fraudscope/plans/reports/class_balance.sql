-- class_balance over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), per_label AS (
    SELECT is_fraud, count(*) AS row_count FROM cur GROUP BY 1
)
SELECT is_fraud, row_count,
       CASE WHEN is_fraud IS NOT NULL THEN
           row_count::DOUBLE / (SELECT sum(row_count) FROM per_label WHERE is_fraud IS NOT NULL) END AS share
FROM per_label
