-- champion_challenger over the latest scoring of each transaction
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
), auc AS (
    SELECT model_version, max(P)::BIGINT AS positives, max(N)::BIGINT AS negatives,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc_roc
    FROM curve GROUP BY model_version
), conf AS (
    SELECT model_version, count(*) AS n,
           count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
    FROM lab GROUP BY model_version
), pr AS (
    SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS r FROM conf
), metrics AS (
    SELECT pr.model_version, pr.n, coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0.0) AS accuracy, p AS precision, r AS recall,
           coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1_score, auc.auc_roc
    FROM pr LEFT JOIN auc USING (model_version)
), long AS (
    SELECT model_version, 'accuracy' AS metric, accuracy AS value FROM metrics
    UNION ALL SELECT model_version, 'precision', precision FROM metrics
    UNION ALL SELECT model_version, 'recall', recall FROM metrics
    UNION ALL SELECT model_version, 'f1_score', f1_score FROM metrics
    UNION ALL SELECT model_version, 'auc_roc', auc_roc FROM metrics
), base AS (
    SELECT model_version, metric, baseline FROM (
        SELECT *, row_number() OVER (PARTITION BY model_version, metric ORDER BY set_at DESC) AS rb FROM model_baselines
    ) WHERE rb = 1
), share AS (
    SELECT 'traffic_share' AS metric,
           (count(*) FILTER (WHERE model_version = 'v1.0.0'))::DOUBLE / count(*) AS champion,
           (count(*) FILTER (WHERE model_version = 'v1.1.0'))::DOUBLE / count(*) AS challenger
    FROM s
), side AS (
    SELECT m.metric,
           max(value) FILTER (WHERE model_version = 'v1.0.0') AS champion,
           max(value) FILTER (WHERE model_version = 'v1.1.0') AS challenger
    FROM (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('auc_roc')) m(metric)
    LEFT JOIN long ON long.metric = m.metric GROUP BY m.metric
)
SELECT metric, champion, challenger, challenger - champion AS difference FROM (SELECT * FROM share UNION ALL SELECT * FROM side)
