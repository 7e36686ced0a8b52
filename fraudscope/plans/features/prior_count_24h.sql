-- prior_count_24h over the valid current transactions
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
), c AS (
    SELECT a.transaction_id, count(b.transaction_id) AS txn_count_24h
    FROM v a LEFT JOIN v b
      ON b.customer_id = a.customer_id AND b.us >= a.us - 86400000000 AND b.us <= a.us
     AND (b.us < a.us OR b.transaction_id < a.transaction_id)
    GROUP BY a.transaction_id
)
SELECT transaction_id, txn_count_24h, (txn_count_24h > 10)::INTEGER AS high_velocity FROM c
