-- interaction_flags over the valid current transactions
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
), m AS (SELECT customer_id, avg(amount) AS mean FROM v GROUP BY customer_id
), pc AS (SELECT customer_id, merchant_id, count(*) AS n FROM v GROUP BY ALL
), c1 AS (
    SELECT a.transaction_id, count(b.transaction_id) AS n1
    FROM v a LEFT JOIN v b ON b.customer_id = a.customer_id AND b.us >= a.us - 3600000000 AND b.us < a.us
    GROUP BY a.transaction_id
)
SELECT v.transaction_id,
       (hour(v.timestamp AT TIME ZONE 'UTC') BETWEEN 0 AND 6 AND v.amount > m.mean)::INTEGER AS late_night_high_amount,
       (c1.n1 > 3 AND v.amount > m.mean)::INTEGER AS high_velocity_high_amount,
       (pc.n = 1)::INTEGER AS is_first_merchant_transaction
FROM v JOIN m USING (customer_id) JOIN pc USING (customer_id, merchant_id) JOIN c1 USING (transaction_id)
