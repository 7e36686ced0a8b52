-- segment_lift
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
), pc AS (
    SELECT a.transaction_id, count(b.transaction_id) AS prior
    FROM v a LEFT JOIN v b ON b.customer_id = a.customer_id AND b.us >= a.us - 86400000000 AND b.us <= a.us
     AND (b.us < a.us OR b.transaction_id < a.transaction_id)
    GROUP BY a.transaction_id
), mc AS (SELECT merchant_id, count(*) AS mrows FROM v GROUP BY merchant_id
), pr AS (SELECT customer_id, merchant_id, count(*) AS prows FROM v GROUP BY ALL
), x AS (
    SELECT v.*, pc.prior, mc.mrows, pr.prows FROM v JOIN pc USING (transaction_id) JOIN mc USING (merchant_id)
    JOIN pr USING (customer_id, merchant_id)
), seg AS (
    SELECT 'high_velocity' AS segment, is_fraud FROM x WHERE prior > 10
    UNION ALL SELECT 'new_merchant', is_fraud FROM x WHERE mrows < 100
    UNION ALL SELECT 'round_amount', is_fraud FROM x WHERE amount % 100 = 0
    UNION ALL SELECT 'mid_range_amount', is_fraud FROM x WHERE amount BETWEEN 500 AND 2000
    UNION ALL SELECT 'first_visit', is_fraud FROM x WHERE prows = 1
), names(segment) AS (VALUES ('high_velocity'), ('new_merchant'), ('round_amount'), ('mid_range_amount'), ('first_visit'))
SELECT names.segment, count(seg.segment) AS rows, avg(seg.is_fraud) AS fraud_rate,
       avg(seg.is_fraud) / (SELECT avg(is_fraud) FROM x) AS lift
FROM names LEFT JOIN seg USING (segment) GROUP BY names.segment
