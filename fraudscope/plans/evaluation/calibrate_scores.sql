-- calibrate_scores: isotonic regression as the greatest, over ranges that start at or before a score,
-- of the least mean label of those ranges that end at or after it
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn FROM scored_labels
), s AS (
    SELECT transaction_id, model_version, label,
           round_even((0.4 * score_a + 0.4 * score_b + coalesce(0.2 * score_c, 0.0))
                      / (0.8 + CASE WHEN score_c IS NOT NULL THEN 0.2 ELSE 0.0 END), 6) AS score
    FROM ranked WHERE rn = 1
), c AS (
    SELECT model_version, score, count(*) AS n, sum(label) AS f FROM s WHERE label IS NOT NULL GROUP BY ALL
), p AS (
    SELECT model_version, score, n, f, sum(n) OVER w AS upto_n, sum(f) OVER w AS upto_f
    FROM c WINDOW w AS (PARTITION BY model_version ORDER BY score)
), ranges AS (
    SELECT a.model_version, a.score AS low, b.score AS high,
           (b.upto_f - a.upto_f + a.f)::double / (b.upto_n - a.upto_n + a.n)::double AS mean
    FROM p a JOIN p b ON a.model_version = b.model_version AND a.score <= b.score
), least_mean AS (
    SELECT model_version, high AS score, min(mean) OVER (
        PARTITION BY model_version, low ORDER BY high ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean
    FROM ranges
), fit AS (
    SELECT model_version, score, max(mean) AS y FROM least_mean GROUP BY ALL
)
SELECT s.transaction_id, s.model_version, s.score,
       CASE WHEN lo.y IS NULL THEN hi.y WHEN hi.y IS NULL OR hi.score = lo.score THEN lo.y
            ELSE lo.y + (hi.y - lo.y) * (s.score - lo.score) / (hi.score - lo.score) END AS calibrated_score
FROM s
ASOF LEFT JOIN fit lo ON s.model_version = lo.model_version AND s.score >= lo.score
ASOF LEFT JOIN fit hi ON s.model_version = hi.model_version AND s.score <= hi.score
