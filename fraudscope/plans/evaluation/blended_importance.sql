-- blended_importance
WITH rows AS (
    SELECT DISTINCT model_version, member, feature, importance FROM feature_importances
    WHERE member IN ('boosted_weighted', 'boosted_balanced')
), shares AS (
    SELECT *, importance / nullif(sum(importance) OVER (PARTITION BY model_version, member), 0) AS share FROM rows
), per_feature AS (
    SELECT model_version, feature, sum(coalesce(share * 0.4, 0.0)) AS blend FROM shares GROUP BY ALL
), scaled AS (
    SELECT model_version, feature, coalesce(blend / nullif(sum(blend) OVER (PARTITION BY model_version), 0), 0.0) AS importance
    FROM per_feature
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, feature) AS rank FROM scaled
)
SELECT model_version, feature, importance, rank::INTEGER AS rank FROM ranked
