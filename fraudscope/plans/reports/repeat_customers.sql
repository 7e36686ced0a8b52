-- repeat_customers over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), per_customer AS (
    SELECT customer_id, count(*) AS n FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE n > 1) / count(*) AS repeat_pct
FROM per_customer
