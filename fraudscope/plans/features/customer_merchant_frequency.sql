-- customer_merchant_frequency over the valid current transactions
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), v AS (
    SELECT *, epoch_us(timestamp) AS us FROM cur
    WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND timestamp IS NOT NULL
      AND amount IS NOT NULL AND amount > 0
), pc AS (
    SELECT customer_id, merchant_id, count(*) AS n FROM v GROUP BY ALL
)
SELECT v.transaction_id, pc.n AS customer_merchant_frequency, (pc.n = 1)::INTEGER AS is_first_merchant_transaction
FROM v JOIN pc USING (customer_id, merchant_id)
