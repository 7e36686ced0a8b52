-- gap_histogram_by_class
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
), vals AS (
    SELECT is_fraud, hours_since_last AS v FROM g WHERE hours_since_last < 48 AND is_fraud IS NOT NULL
), edges AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 48.0 AS w FROM vals
), binned AS (
    SELECT is_fraud, CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w)::INTEGER + 1, 48) END AS bin, count(*) AS n
    FROM vals, edges GROUP BY ALL
), frame AS (SELECT * FROM (SELECT DISTINCT is_fraud FROM vals) c, edges, generate_series(1, 48) s(bin))
SELECT is_fraud, frame.bin::INTEGER AS bin, lo + (frame.bin - 1) * w AS bin_low, lo + frame.bin * w AS bin_high,
       coalesce(binned.n, 0) AS count
FROM frame LEFT JOIN binned USING (is_fraud, bin)
