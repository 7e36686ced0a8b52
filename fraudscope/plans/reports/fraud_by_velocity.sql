-- fraud_by_velocity
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), t AS (
    SELECT *, epoch_us(timestamp) AS us FROM cur WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), g AS (
    SELECT *, (us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id)) / 3.6e9 AS hours_since_last FROM t
), act AS (
    SELECT a.transaction_id, count(*) AS tx_count_24h, sum(b.amount) AS amount_sum_24h
    FROM t a JOIN t b ON b.customer_id = a.customer_id AND b.us > a.us - 86400000000 AND b.us <= a.us
     AND (b.us < a.us OR b.transaction_id <= a.transaction_id)
    GROUP BY a.transaction_id
)
SELECT act.tx_count_24h, count(*) AS row_count, avg(t.is_fraud) AS fraud_rate
FROM act JOIN t USING (transaction_id)
GROUP BY act.tx_count_24h ORDER BY act.tx_count_24h LIMIT 20
