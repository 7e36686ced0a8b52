-- merchant_summary over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT merchant_id, count(*) AS tx_count,
       (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) // (count(amount) * 1000000)) + CASE WHEN 2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) > (count(amount) * 1000000) OR (2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) = (count(amount) * 1000000) AND ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 1000000)) + (count(amount) * 1000000)) % (count(amount) * 1000000)) // (count(amount) * 1000000)) % 2 <> 0) THEN 1 ELSE 0 END) / 10000.0 AS avg_amount,
       round_even(sum(amount::DECIMAL(38,10)), 4)::DOUBLE AS total_volume,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       round_even((sum(is_fraud) * 10000)::DOUBLE / nullif(count(is_fraud), 0), 0) / 10000 AS fraud_rate,
       count(DISTINCT customer_id) AS unique_customers
FROM cur WHERE merchant_id IS NOT NULL GROUP BY merchant_id
