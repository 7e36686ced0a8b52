-- rolling_velocity over the valid current transactions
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
), r AS (
    SELECT a.transaction_id,
           count(b.transaction_id) FILTER (WHERE b.us >= a.us - 1 * 3600000000) AS tx_count_1h,
           count(b.transaction_id) FILTER (WHERE b.us >= a.us - 6 * 3600000000) AS tx_count_6h,
           count(b.transaction_id) FILTER (WHERE b.us >= a.us - 24 * 3600000000) AS tx_count_24h,
           count(b.transaction_id) FILTER (WHERE b.us >= a.us - 168 * 3600000000) AS tx_count_168h,
           coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 1 * 3600000000), 0.0) AS tx_amount_sum_1h,
           coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 6 * 3600000000), 0.0) AS tx_amount_sum_6h,
           coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 24 * 3600000000), 0.0) AS tx_amount_sum_24h,
           coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 168 * 3600000000), 0.0) AS tx_amount_sum_168h,
           count(DISTINCT b.merchant_id) FILTER (WHERE b.us >= a.us - 1 * 3600000000) AS unique_merchants_1h,
           count(DISTINCT b.merchant_id) FILTER (WHERE b.us >= a.us - 6 * 3600000000) AS unique_merchants_6h,
           count(DISTINCT b.merchant_id) FILTER (WHERE b.us >= a.us - 24 * 3600000000) AS unique_merchants_24h,
           count(DISTINCT b.merchant_id) FILTER (WHERE b.us >= a.us - 168 * 3600000000) AS unique_merchants_168h
    FROM v a LEFT JOIN v b
      ON b.customer_id = a.customer_id AND b.us >= a.us - 168 * 3600000000 AND b.us < a.us
    GROUP BY a.transaction_id
)
SELECT *, tx_count_1h / (tx_count_6h + 1) AS velocity_acceleration FROM r
