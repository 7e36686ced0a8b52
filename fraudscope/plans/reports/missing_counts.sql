-- missing_counts over every stored row
SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS missing_count, (count(*) FILTER (WHERE transaction_id IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, (count(*) FILTER (WHERE customer_id IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'merchant_id' AS column_name, count(*) FILTER (WHERE merchant_id IS NULL) AS missing_count, (count(*) FILTER (WHERE merchant_id IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE timestamp IS NULL) AS missing_count, (count(*) FILTER (WHERE timestamp IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS missing_count, (count(*) FILTER (WHERE amount IS NULL OR isnan(amount)))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'is_fraud' AS column_name, count(*) FILTER (WHERE is_fraud IS NULL) AS missing_count, (count(*) FILTER (WHERE is_fraud IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'merchant_category' AS column_name, count(*) FILTER (WHERE merchant_category IS NULL) AS missing_count, (count(*) FILTER (WHERE merchant_category IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS missing_count, (count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS missing_count, (count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'device_id' AS column_name, count(*) FILTER (WHERE device_id IS NULL) AS missing_count, (count(*) FILTER (WHERE device_id IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'ip_address' AS column_name, count(*) FILTER (WHERE ip_address IS NULL) AS missing_count, (count(*) FILTER (WHERE ip_address IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS missing_count, (count(*) FILTER (WHERE ingested_at IS NULL))::DOUBLE / count(*) AS missing_share FROM card_txns
