-- blend_scores over the latest scoring of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn FROM scored_labels
), s AS (
    SELECT * EXCLUDE (rn),
           round_even((0.4 * score_a + 0.4 * score_b + coalesce(0.2 * score_c, 0.0))
                      / (0.8 + CASE WHEN score_c IS NOT NULL THEN 0.2 ELSE 0.0 END), 6) AS score
    FROM ranked WHERE rn = 1
), lab AS (SELECT * FROM s WHERE label IS NOT NULL)
SELECT transaction_id, model_version, score, 1 - score AS score_complement FROM s
