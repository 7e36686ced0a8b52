-- best_f2_threshold over the latest scoring of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC) AS rn FROM scored_labels
), s AS (
    SELECT * EXCLUDE (rn),
           round_even((0.4 * score_a + 0.4 * score_b + coalesce(0.2 * score_c, 0.0))
                      / (0.8 + CASE WHEN score_c IS NOT NULL THEN 0.2 ELSE 0.0 END), 6) AS score
    FROM ranked WHERE rn = 1
), lab AS (SELECT * FROM s WHERE label IS NOT NULL), cnt AS (
    SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM lab GROUP BY ALL
), curve AS (
    SELECT model_version, score, pos, neg,
           sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp,
           sum(pos) OVER (PARTITION BY model_version) AS P,
           sum(neg) OVER (PARTITION BY model_version) AS N
    FROM cnt
), f AS (
    SELECT *, coalesce(5.0 * tp / nullif(5 * tp + 4 * (P - tp) + fp, 0), 0.0) AS f2,
           row_number() OVER (PARTITION BY model_version
                              ORDER BY coalesce(5.0 * tp / nullif(5 * tp + 4 * (P - tp) + fp, 0), 0.0) DESC, score) AS pick
    FROM curve
)
SELECT model_version, score AS threshold, f2, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp::DOUBLE / nullif(P, 0), 0.0) AS recall
FROM f WHERE pick = 1
