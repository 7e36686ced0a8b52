-- amount_box_stats over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), vals AS (SELECT is_fraud, amount FROM cur WHERE is_fraud IS NOT NULL AND amount IS NOT NULL
), qs AS (
    SELECT is_fraud, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3 FROM vals GROUP BY is_fraud
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM qs
)
SELECT f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr,
       min(v.amount) FILTER (WHERE v.amount >= f.flo) AS lower_whisker,
       max(v.amount) FILTER (WHERE v.amount <= f.fhi) AS upper_whisker,
       count(*) FILTER (WHERE v.amount < f.flo OR v.amount > f.fhi) AS outlier_count
FROM f JOIN vals v USING (is_fraud)
GROUP BY f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr
