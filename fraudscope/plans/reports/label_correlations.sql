-- label_correlations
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
), lc AS (
SELECT 'amount' AS feature, covar_samp(amount, is_fraud) / nullif(stddev_samp(amount) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'hour' AS feature, covar_samp(hour, is_fraud) / nullif(stddev_samp(hour) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'tx_count_24h' AS feature, covar_samp(tx_count_24h, is_fraud) / nullif(stddev_samp(tx_count_24h) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'amount_sum_24h' AS feature, covar_samp(amount_sum_24h, is_fraud) / nullif(stddev_samp(amount_sum_24h) * stddev_samp(is_fraud), 0) AS r FROM feats
UNION ALL
SELECT 'hours_since_last' AS feature, covar_samp(hours_since_last, is_fraud) / nullif(stddev_samp(hours_since_last) * stddev_samp(is_fraud), 0) AS r FROM feats
)
SELECT feature, r, abs(r) AS abs_r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INTEGER AS rank FROM lc
