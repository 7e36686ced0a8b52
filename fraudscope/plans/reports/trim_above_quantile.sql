-- trim_above_quantile over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), q AS (SELECT quantile_cont(amount, 0.95) AS q FROM cur)
SELECT transaction_id, amount, q.q AS q FROM cur, q WHERE amount < q.q
