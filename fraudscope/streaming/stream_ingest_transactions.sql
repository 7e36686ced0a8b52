-- stream_ingest_transactions
WITH v AS (
    SELECT * FROM card_txns
    WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND timestamp IS NOT NULL
      AND trim(customer_id) <> '' AND trim(merchant_id) <> ''
      AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
), r AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn FROM v
)
SELECT transaction_id, customer_id, merchant_id, timestamp, amount, is_fraud, merchant_category, latitude, longitude,
       device_id, ip_address, ingested_at, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM r WHERE rn = 1
