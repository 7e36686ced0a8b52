-- hourly_fraud_stats over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), hourly AS (
    SELECT hour(timestamp AT TIME ZONE 'UTC') AS hour,
           count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
           count(is_fraud) AS total_count,
           (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) // (count(amount) * 1000000)) + CASE WHEN 2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) > (count(amount) * 1000000) OR (2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) = (count(amount) * 1000000) AND ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) // (count(amount) * 1000000)) % 2 <> 0) THEN 1 ELSE 0 END) / 10000.0 AS mean_amount
    FROM cur WHERE timestamp IS NOT NULL GROUP BY 1
)
SELECT hour::INTEGER AS hour, fraud_count, total_count,
       round_even((fraud_count * 10000)::DOUBLE / nullif(total_count, 0), 0) / 10000 AS fraud_rate,
       mean_amount AS avg_amount,
       100 * (round_even((fraud_count * 10000)::DOUBLE / nullif(total_count, 0), 0) / 10000) AS fraud_rate_pct
FROM hourly
