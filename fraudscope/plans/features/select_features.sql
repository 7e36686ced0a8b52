-- select_features: the fourteen highest-ranked features in their order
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
), c AS (
    SELECT customer_id, avg(amount) AS mean, stddev_samp(amount) AS std FROM v GROUP BY customer_id
), m AS (
    SELECT merchant_id, avg(is_fraud) AS rate FROM v GROUP BY merchant_id
), p AS (
    SELECT customer_id, merchant_id, count(*) AS n FROM v GROUP BY ALL
), w AS (
    SELECT *, us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS gap,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS n1,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING) AS n6,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS n24
    FROM v
)
SELECT transaction_id, hour(timestamp) AS transaction_hour, (hour(timestamp) <= 6)::INT AS is_late_night,
       coalesce(gap / 1e6, 0.0) AS seconds_since_last_transaction, n1 AS tx_count_1h, n24 AS tx_count_24h,
       amount / (mean + 1) AS amount_vs_personal_avg, (amount - mean) / (std + 1) AS amount_zscore,
       n1 / (n6 + 1) AS velocity_acceleration, rate AS merchant_fraud_rate,
       coalesce(merchant_category IN ('gambling', 'crypto', 'cash_advance'), FALSE)::INT AS is_high_risk_merchant,
       n AS customer_merchant_frequency, (n = 1)::INT AS is_first_merchant_transaction,
       (hour(timestamp) <= 6 AND amount > mean)::INT AS late_night_high_amount, (n1 > 3 AND amount > mean)::INT AS high_velocity_high_amount
FROM w JOIN c USING (customer_id) JOIN m USING (merchant_id) JOIN p USING (customer_id, merchant_id)
