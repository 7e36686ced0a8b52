-- customer_zscore over the valid current transactions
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
), s AS (
    SELECT customer_id, avg(amount) AS m, stddev_samp(amount) AS sd FROM v GROUP BY customer_id
), z AS (
    SELECT v.transaction_id, CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (v.amount - s.m) / s.sd END AS amount_zscore
    FROM v JOIN s USING (customer_id)
)
SELECT transaction_id, amount_zscore, (abs(amount_zscore) > 3.0)::INTEGER AS is_amount_anomaly FROM z
