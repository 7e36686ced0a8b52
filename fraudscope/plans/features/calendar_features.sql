-- calendar_features over the valid current transactions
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
)
SELECT transaction_id,
       hour(timestamp AT TIME ZONE 'UTC')::INTEGER AS transaction_hour,
       ((dayofweek(timestamp AT TIME ZONE 'UTC') + 6) % 7)::INTEGER AS transaction_day_of_week,
       day(timestamp AT TIME ZONE 'UTC')::INTEGER AS transaction_day_of_month,
       (hour(timestamp AT TIME ZONE 'UTC') BETWEEN 0 AND 6)::INTEGER AS is_late_night,
       (((dayofweek(timestamp AT TIME ZONE 'UTC') + 6) % 7) IN (5, 6))::INTEGER AS is_weekend,
       sin(2 * pi() * hour(timestamp AT TIME ZONE 'UTC') / 24) AS hour_sin,
       cos(2 * pi() * hour(timestamp AT TIME ZONE 'UTC') / 24) AS hour_cos
FROM v
