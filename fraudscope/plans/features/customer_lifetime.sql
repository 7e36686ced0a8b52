-- customer_lifetime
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
), l AS (
    SELECT customer_id, sum(amount) AS customer_total_amount, count(*) AS customer_tx_count,
           min(timestamp) AS first_tx, max(timestamp) AS last_tx,
           (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 86400000000 AS customer_age_days
    FROM v GROUP BY customer_id
)
SELECT *, customer_age_days / (customer_tx_count + 1) AS avg_days_between_tx FROM l
