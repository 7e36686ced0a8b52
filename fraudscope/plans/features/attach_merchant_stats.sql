-- attach_merchant_stats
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
SELECT merchant_id, avg(amount) AS merchant_avg_amount, stddev_samp(amount) AS merchant_std_amount,
       count(*) AS merchant_tx_count, avg(is_fraud) AS merchant_fraud_rate
FROM v GROUP BY merchant_id
)
SELECT v.transaction_id, s.merchant_avg_amount, s.merchant_std_amount, s.merchant_tx_count, s.merchant_fraud_rate,
       coalesce(v.merchant_category IN ('gambling', 'crypto', 'cash_advance'), false)::INTEGER AS is_high_risk_merchant,
       (s.merchant_tx_count < 100)::INTEGER AS is_new_merchant
FROM v JOIN s USING (merchant_id)
