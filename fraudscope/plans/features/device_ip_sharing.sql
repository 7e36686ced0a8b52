-- device_ip_sharing: distinct customers of the same device or address before each row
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
), d AS (
    SELECT a.transaction_id
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 1 * 3600000000) AS device_customers_1h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 6 * 3600000000) AS device_customers_6h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 24 * 3600000000) AS device_customers_24h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 168 * 3600000000) AS device_customers_168h
    FROM v a LEFT JOIN v b ON b.device_id = a.device_id AND b.us >= a.us - 168 * 3600000000 AND b.us < a.us
    WHERE a.device_id <> '' GROUP BY a.transaction_id
), i AS (
    SELECT a.transaction_id
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 1 * 3600000000) AS ip_customers_1h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 6 * 3600000000) AS ip_customers_6h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 24 * 3600000000) AS ip_customers_24h
           , count(DISTINCT b.customer_id) FILTER (WHERE b.us >= a.us - 168 * 3600000000) AS ip_customers_168h
    FROM v a LEFT JOIN v b ON b.ip_address = a.ip_address AND b.us >= a.us - 168 * 3600000000 AND b.us < a.us
    WHERE a.ip_address <> '' GROUP BY a.transaction_id
)
SELECT v.transaction_id, d.* EXCLUDE (transaction_id), i.* EXCLUDE (transaction_id)
FROM v LEFT JOIN d USING (transaction_id) LEFT JOIN i USING (transaction_id)
