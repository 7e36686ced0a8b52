-- amount_histogram over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), vals AS (SELECT amount AS v FROM cur WHERE amount IS NOT NULL
), edges AS (
    SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM vals 
), binned AS (
    SELECT CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w)::INTEGER + 1, 50) END AS bin, count(*) AS n
    FROM vals JOIN edges ON TRUE GROUP BY ALL
), frame AS (
    SELECT * FROM (SELECT 1 AS one) g JOIN edges ON TRUE CROSS JOIN generate_series(1, 50) s(bin)
)
SELECT frame.bin::INTEGER AS bin, lo + (frame.bin - 1) * w AS bin_low, lo + frame.bin * w AS bin_high,
       coalesce(binned.n, 0) AS count
FROM frame LEFT JOIN binned USING (bin)
WHERE lo IS NOT NULL
