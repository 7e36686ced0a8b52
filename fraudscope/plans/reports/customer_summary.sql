-- customer_summary over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
)
SELECT customer_id, count(*) AS tx_count,
       (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 100000000)) + (count(amount) * 100000000)) % (count(amount) * 100000000)) // (count(amount) * 100000000)) + CASE WHEN 2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 100000000)) + (count(amount) * 100000000)) % (count(amount) * 100000000)) > (count(amount) * 100000000) OR (2 * (((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 100000000)) + (count(amount) * 100000000)) % (count(amount) * 100000000)) = (count(amount) * 100000000) AND ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) - ((((sum(amount::DECIMAL(38,10)) * 10000000000)::HUGEINT) % (count(amount) * 100000000)) + (count(amount) * 100000000)) % (count(amount) * 100000000)) // (count(amount) * 100000000)) % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS avg_amount,
       round_even(stddev_samp(amount) * 100, 0) / 100 AS std_amount,
       round_even(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS total_amount,
       round_even((sum(is_fraud) * 100)::DOUBLE / nullif(count(is_fraud), 0), 0) / 100 AS fraud_rate,
       min(timestamp) AS first_tx, max(timestamp) AS last_tx,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 86400000000 AS lifetime_days
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
