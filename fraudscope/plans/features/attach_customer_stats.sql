-- attach_customer_stats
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
    SELECT customer_id, avg(amount) AS customer_amount_mean, stddev_samp(amount) AS customer_amount_std,
           min(amount) AS customer_amount_min, max(amount) AS customer_amount_max,
           quantile_cont(amount, 0.5) AS customer_amount_median
    FROM v GROUP BY customer_id
)
SELECT v.transaction_id, s.customer_amount_mean, s.customer_amount_std, s.customer_amount_min, s.customer_amount_max,
       s.customer_amount_median, v.amount / (s.customer_amount_mean + 1) AS amount_vs_personal_avg,
       (v.amount - s.customer_amount_mean) / (s.customer_amount_std + 1) AS amount_zscore
FROM v JOIN s USING (customer_id)
