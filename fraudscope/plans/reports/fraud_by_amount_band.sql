-- fraud_by_amount_band over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), banded AS (
    SELECT CASE WHEN amount > 0 AND amount <= 100 THEN 1
                WHEN amount > 100 AND amount <= 500 THEN 2
                WHEN amount > 500 AND amount <= 1000 THEN 3
                WHEN amount > 1000 AND amount <= 5000 THEN 4
                WHEN amount > 5000 AND amount <= 10000 THEN 5
                WHEN amount > 10000 THEN 6 END AS band_order, is_fraud
    FROM cur
), bands(band, band_order) AS (
    VALUES ('0-100', 1), ('100-500', 2), ('500-1K', 3), ('1K-5K', 4), ('5K-10K', 5), ('10K+', 6)
)
SELECT b.band, b.band_order::INTEGER AS band_order, count(x.band_order) AS row_count, avg(x.is_fraud) AS fraud_rate
FROM bands b LEFT JOIN banded x ON x.band_order = b.band_order
GROUP BY 1, 2
