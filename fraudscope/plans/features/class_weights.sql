-- class_weights
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), lab AS (SELECT transaction_id, is_fraud FROM cur WHERE is_fraud IS NOT NULL
), sizes AS (SELECT is_fraud, count(*) AS nc FROM lab GROUP BY is_fraud)
SELECT lab.transaction_id, lab.is_fraud, CASE WHEN lab.is_fraud = 1 THEN 3.5 ELSE 1.0 END AS weight_positive,
       (SELECT count(*) FROM lab) / (2.0 * sizes.nc) AS weight_balanced
FROM lab JOIN sizes USING (is_fraud)
