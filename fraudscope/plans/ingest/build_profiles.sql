-- build_profiles
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), v AS (
    SELECT * FROM cur
    WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND timestamp IS NOT NULL
      AND amount IS NOT NULL AND amount > 0
), tr AS (SELECT * FROM v WHERE timestamp < TIMESTAMPTZ '2024-06-01 00:00:00+00')
SELECT customer_id, count(*) AS customer_tx_count, sum(amount) AS customer_total_amount, avg(amount) AS customer_amount_mean,
       min(amount) AS customer_amount_min, max(amount) AS customer_amount_max, stddev_samp(amount) AS customer_amount_std,
       quantile_cont(amount, 0.5) AS customer_amount_median, min(timestamp) AS first_tx, max(timestamp) AS last_tx,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 86400000000 AS customer_age_days
FROM tr GROUP BY customer_id
