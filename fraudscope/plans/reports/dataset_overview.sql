-- dataset_overview over every stored row
SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_transactions,
       12 AS column_count, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM card_txns
