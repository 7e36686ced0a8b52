-- customer_activity_histogram over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), vals AS (
    SELECT 'tx_count' AS measure, count(*)::DOUBLE AS v FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'avg_amount' AS measure, avg(amount) AS v FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(amount) > 0
), edges AS (
    SELECT measure, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM vals GROUP BY measure
), binned AS (
    SELECT measure, CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w)::INTEGER + 1, 50) END AS bin, count(*) AS n
    FROM vals JOIN edges USING (measure) GROUP BY ALL
), frame AS (
    SELECT * FROM (SELECT DISTINCT measure,  FROM vals) g JOIN edges USING (measure) CROSS JOIN generate_series(1, 50) s(bin)
)
SELECT measure, frame.bin::INTEGER AS bin, lo + (frame.bin - 1) * w AS bin_low, lo + frame.bin * w AS bin_high,
       coalesce(binned.n, 0) AS count
FROM frame LEFT JOIN binned USING (measure, bin)
WHERE lo IS NOT NULL
