-- correlation_matrix
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), t AS (
    SELECT *, epoch_us(timestamp) AS us FROM cur WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), g AS (
    SELECT *, (us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id)) / 3.6e9 AS hours_since_last FROM t
), act AS (
    SELECT a.transaction_id, count(*) AS tx_count_24h, sum(b.amount) AS amount_sum_24h
    FROM t a JOIN t b ON b.customer_id = a.customer_id AND b.us > a.us - 86400000000 AND b.us <= a.us
     AND (b.us < a.us OR b.transaction_id <= a.transaction_id)
    GROUP BY a.transaction_id
), feats AS (
    SELECT g.amount, hour(g.timestamp AT TIME ZONE 'UTC')::DOUBLE AS hour, act.tx_count_24h::DOUBLE AS tx_count_24h,
           act.amount_sum_24h, g.hours_since_last, g.is_fraud::DOUBLE AS is_fraud
    FROM g JOIN act USING (transaction_id)
    WHERE g.amount IS NOT NULL AND act.amount_sum_24h IS NOT NULL AND g.hours_since_last IS NOT NULL AND g.is_fraud IS NOT NULL
)
SELECT 'amount' AS feature_a, 'amount' AS feature_b, covar_samp(amount, amount) / nullif(stddev_samp(amount) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'amount' AS feature_a, 'hour' AS feature_b, covar_samp(amount, hour) / nullif(stddev_samp(amount) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'amount' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(amount, tx_count_24h) / nullif(stddev_samp(amount) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'amount' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(amount, amount_sum_24h) / nullif(stddev_samp(amount) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'amount' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(amount, hours_since_last) / nullif(stddev_samp(amount) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'amount' AS feature_a, 'is_fraud' AS feature_b, covar_samp(amount, is_fraud) / nullif(stddev_samp(amount) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'amount' AS feature_b, covar_samp(hour, amount) / nullif(stddev_samp(hour) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'hour' AS feature_b, covar_samp(hour, hour) / nullif(stddev_samp(hour) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(hour, tx_count_24h) / nullif(stddev_samp(hour) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(hour, amount_sum_24h) / nullif(stddev_samp(hour) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(hour, hours_since_last) / nullif(stddev_samp(hour) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature_a, 'is_fraud' AS feature_b, covar_samp(hour, is_fraud) / nullif(stddev_samp(hour) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'amount' AS feature_b, covar_samp(tx_count_24h, amount) / nullif(stddev_samp(tx_count_24h) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'hour' AS feature_b, covar_samp(tx_count_24h, hour) / nullif(stddev_samp(tx_count_24h) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(tx_count_24h, tx_count_24h) / nullif(stddev_samp(tx_count_24h) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(tx_count_24h, amount_sum_24h) / nullif(stddev_samp(tx_count_24h) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(tx_count_24h, hours_since_last) / nullif(stddev_samp(tx_count_24h) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature_a, 'is_fraud' AS feature_b, covar_samp(tx_count_24h, is_fraud) / nullif(stddev_samp(tx_count_24h) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'amount' AS feature_b, covar_samp(amount_sum_24h, amount) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'hour' AS feature_b, covar_samp(amount_sum_24h, hour) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(amount_sum_24h, tx_count_24h) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(amount_sum_24h, amount_sum_24h) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(amount_sum_24h, hours_since_last) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature_a, 'is_fraud' AS feature_b, covar_samp(amount_sum_24h, is_fraud) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'amount' AS feature_b, covar_samp(hours_since_last, amount) / nullif(stddev_samp(hours_since_last) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'hour' AS feature_b, covar_samp(hours_since_last, hour) / nullif(stddev_samp(hours_since_last) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(hours_since_last, tx_count_24h) / nullif(stddev_samp(hours_since_last) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(hours_since_last, amount_sum_24h) / nullif(stddev_samp(hours_since_last) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(hours_since_last, hours_since_last) / nullif(stddev_samp(hours_since_last) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature_a, 'is_fraud' AS feature_b, covar_samp(hours_since_last, is_fraud) / nullif(stddev_samp(hours_since_last) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'amount' AS feature_b, covar_samp(is_fraud, amount) / nullif(stddev_samp(is_fraud) * stddev_samp(amount), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'hour' AS feature_b, covar_samp(is_fraud, hour) / nullif(stddev_samp(is_fraud) * stddev_samp(hour), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'tx_count_24h' AS feature_b, covar_samp(is_fraud, tx_count_24h) / nullif(stddev_samp(is_fraud) * stddev_samp(tx_count_24h), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'amount_sum_24h' AS feature_b, covar_samp(is_fraud, amount_sum_24h) / nullif(stddev_samp(is_fraud) * stddev_samp(amount_sum_24h), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'hours_since_last' AS feature_b, covar_samp(is_fraud, hours_since_last) / nullif(stddev_samp(is_fraud) * stddev_samp(hours_since_last), 0) AS r FROM feats
UNION ALL
SELECT 'is_fraud' AS feature_a, 'is_fraud' AS feature_b, covar_samp(is_fraud, is_fraud) / nullif(stddev_samp(is_fraud) * stddev_samp(is_fraud), 0) AS r FROM feats
