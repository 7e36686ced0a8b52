-- score_calibration over the latest scoring of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn FROM scored_labels
), s AS (
    SELECT * EXCLUDE (rn),
           round_even((0.4 * score_a + 0.4 * score_b + coalesce(0.2 * score_c, 0.0))
                      / (0.8 + CASE WHEN score_c IS NOT NULL THEN 0.2 ELSE 0.0 END), 6) AS score
    FROM ranked WHERE rn = 1
), lab AS (SELECT * FROM s WHERE label IS NOT NULL), binned AS (
    SELECT model_version, (least(floor(score * 10), 9) + 1)::INTEGER AS bin, score, label FROM lab
), grid AS (
    SELECT DISTINCT model_version, g.bin::INTEGER AS bin FROM lab, generate_series(1, 10) g(bin)
)
SELECT grid.model_version, grid.bin, (grid.bin - 1) / 10.0 AS bin_low, grid.bin / 10.0 AS bin_high,
       count(binned.score) AS n, avg(binned.score) AS mean_score, avg(binned.label) AS fraud_rate
FROM grid LEFT JOIN binned USING (model_version, bin)
GROUP BY grid.model_version, grid.bin
