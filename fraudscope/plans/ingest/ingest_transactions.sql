-- ingest_transactions
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT transaction_id, customer_id, merchant_id, timestamp, amount, is_fraud, merchant_category, latitude, longitude,
       device_id, ip_address, ingested_at, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM cur
WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND timestamp IS NOT NULL
  AND regexp_matches(customer_id, '\S') AND regexp_matches(merchant_id, '\S') AND amount IS NOT NULL AND amount > 0
