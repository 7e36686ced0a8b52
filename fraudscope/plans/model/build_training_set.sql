-- build_training_set: each labelled row with the history before its instant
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
), h AS (
    SELECT *, count(*) OVER c AS customer_tx_count, avg(amount) OVER c AS customer_amount_mean,
           stddev_samp(amount) OVER c AS customer_amount_std, max(amount) OVER c AS customer_amount_max,
           count(*) OVER m AS merchant_tx_count, avg(amount) OVER m AS merchant_avg_amount,
           avg(is_fraud) OVER m AS merchant_fraud_rate, count(*) OVER p AS customer_merchant_frequency
    FROM v
    WINDOW c AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           m AS (PARTITION BY merchant_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           p AS (PARTITION BY customer_id, merchant_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id,
       CASE WHEN timestamp < TIMESTAMP '2024-05-01' THEN 'train' WHEN timestamp < TIMESTAMP '2024-06-01' THEN 'validation' ELSE 'test' END AS split,
       is_fraud, amount, customer_tx_count, customer_amount_mean, customer_amount_std, customer_amount_max,
       merchant_tx_count, merchant_avg_amount, merchant_fraud_rate, customer_merchant_frequency
FROM h WHERE is_fraud IS NOT NULL
