-- eda_insights
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT avg(is_fraud) AS fraud_base_rate, [0, 1, 2, 3, 4, 5, 6] AS high_risk_hours, 10 AS velocity_threshold,
       [500, 2000] AS high_risk_amount_range, 100 AS new_merchant_threshold, 3.0::DOUBLE AS amount_zscore_threshold,
       1000.0::DOUBLE AS max_possible_speed
FROM cur WHERE is_fraud IS NOT NULL
