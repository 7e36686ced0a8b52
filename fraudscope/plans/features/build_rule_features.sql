-- build_rule_features over the valid current transactions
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
    SELECT *, lag(us) OVER w AS prev_us, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
    FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY us, transaction_id)
), pc AS (
    SELECT a.transaction_id, count(b.transaction_id) AS txn_count_24h
    FROM v a LEFT JOIN v b ON b.customer_id = a.customer_id AND b.us >= a.us - 86400000000 AND b.us <= a.us
     AND (b.us < a.us OR b.transaction_id < a.transaction_id)
    GROUP BY a.transaction_id
), s AS (
    SELECT customer_id, avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, max(amount) AS max_amount
    FROM v GROUP BY customer_id
), t AS (
    SELECT p.*, pc.txn_count_24h, s.avg_amount, s.std_amount, s.max_amount,
           CASE WHEN s.std_amount IS NULL OR s.std_amount = 0 THEN 0.0 ELSE (p.amount - s.avg_amount) / s.std_amount END AS z,
           prev_us IS NULL AS first_row,
           (latitude IS NOT NULL AND longitude IS NOT NULL AND prev_lat IS NOT NULL AND prev_lon IS NOT NULL) AS located,
           (us - prev_us) / 1e6 AS gap_s,
           111.0 * sqrt((latitude - prev_lat) ^ 2 + (longitude - prev_lon) ^ 2) AS km
    FROM p JOIN pc USING (transaction_id) JOIN s USING (customer_id)
), f AS (
    SELECT *, CASE WHEN first_row THEN 0.0 WHEN NOT located THEN NULL WHEN gap_s = 0 THEN 0.0 ELSE km / (gap_s / 3600.0) END AS speed
    FROM t
)
SELECT transaction_id,
       hour(timestamp AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
       ((dayofweek(timestamp AT TIME ZONE 'UTC') + 6) % 7)::INTEGER AS day_of_week,
       (((dayofweek(timestamp AT TIME ZONE 'UTC') + 6) % 7) IN (5, 6))::INTEGER AS is_weekend,
       txn_count_24h, (txn_count_24h > 10)::INTEGER AS high_velocity,
       avg_amount, std_amount, max_amount, z AS amount_zscore, (abs(z) > 3.0)::INTEGER AS is_amount_anomaly,
       CASE WHEN first_row THEN 0.0 WHEN located THEN km END AS distance_from_prev,
       CASE WHEN first_row THEN 0.0 ELSE gap_s END AS time_since_prev,
       speed, coalesce((speed > 1000.0)::INTEGER, 0) AS impossible_travel
FROM f
