-- hours_since_last over the valid current transactions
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
), p AS (
    SELECT *, lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_us,
           lag(latitude) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_lat,
           lag(longitude) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_lon
    FROM v
)
SELECT transaction_id, customer_id, (us - prev_us) / 3.6e9 AS hours_since_last FROM p
