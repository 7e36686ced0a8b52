-- travel_features over the valid current transactions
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
), t AS (
    SELECT transaction_id,
           prev_us IS NULL AS first_row,
           (latitude IS NOT NULL AND longitude IS NOT NULL AND prev_lat IS NOT NULL AND prev_lon IS NOT NULL) AS located,
           (us - prev_us) / 1e6 AS gap_s,
           111.0 * sqrt((latitude - prev_lat) ^ 2 + (longitude - prev_lon) ^ 2) AS km
    FROM p
), f AS (
    SELECT transaction_id,
           CASE WHEN first_row THEN 0.0 WHEN located THEN km END AS distance_from_prev,
           CASE WHEN first_row THEN 0.0 ELSE gap_s END AS time_since_prev,
           CASE WHEN first_row THEN 0.0 WHEN NOT located THEN NULL WHEN gap_s = 0 THEN 0.0 ELSE km / (gap_s / 3600.0) END AS speed
    FROM t
)
SELECT *, coalesce((speed > 1000)::INTEGER, 0) AS impossible_travel FROM f
