-- feature_information_value: class shares per decile bin of each selected feature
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
), p AS (
    SELECT customer_id, merchant_id, count(*) AS n FROM v GROUP BY ALL
), w AS (
    SELECT *, us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS gap,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS n1,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING) AS n6,
           count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS n24,
           avg(is_fraud) OVER (PARTITION BY merchant_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rate
    FROM v
), features AS (
SELECT is_fraud, hour(timestamp) AS transaction_hour, (hour(timestamp) <= 6)::INT AS is_late_night,
       coalesce(gap / 1e6, 0.0) AS seconds_since_last_transaction, n1 AS tx_count_1h, n24 AS tx_count_24h,
       amount / (mean + 1) AS amount_vs_personal_avg, (amount - mean) / (std + 1) AS amount_zscore,
       n1 / (n6 + 1) AS velocity_acceleration, rate AS merchant_fraud_rate,
       coalesce(merchant_category IN ('gambling', 'crypto', 'cash_advance'), FALSE)::INT AS is_high_risk_merchant,
       n AS customer_merchant_frequency, (n = 1)::INT AS is_first_merchant_transaction,
       (hour(timestamp) <= 6 AND amount > mean)::INT AS late_night_high_amount, (n1 > 3 AND amount > mean)::INT AS high_velocity_high_amount
FROM w JOIN c USING (customer_id) JOIN p USING (customer_id, merchant_id)
WHERE is_fraud IS NOT NULL
), long AS (
    SELECT feature, value, is_fraud
    FROM (SELECT is_fraud, COLUMNS(* EXCLUDE (is_fraud))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))
), e AS (
    SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM long GROUP BY feature
), b AS (
    SELECT feature, CASE WHEN value IS NOT NULL THEN len(list_filter(edges, lambda x: x < value)) END AS bin,
           count(*) FILTER (WHERE is_fraud = 0) AS genuine, count(*) FILTER (WHERE is_fraud = 1) AS fraud
    FROM long JOIN e USING (feature) GROUP BY ALL
), s AS (
    SELECT feature, greatest(genuine / nullif(sum(genuine) OVER f, 0), 0.0001) AS g, greatest(fraud / nullif(sum(fraud) OVER f, 0), 0.0001) AS f,
           least(sum(genuine) OVER f, sum(fraud) OVER f) > 0 AS both_classes
    FROM b WINDOW f AS (PARTITION BY feature)
)
SELECT feature, CASE WHEN bool_and(both_classes) THEN sum((g - f) * ln(g / f)) END AS information_value FROM s GROUP BY feature
