-- stream_hourly_fraud_stats
WITH kept AS (
    SELECT * FROM card_txns WHERE timestamp IS NOT NULL AND ingested_at <= timestamp + INTERVAL 24 HOUR
), first AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM kept
)
SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start, count(*) AS total_count,
       count(is_fraud) AS labelled_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM first WHERE rn = 1 GROUP BY 1
