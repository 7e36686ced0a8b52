-- describe_columns over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), long AS (
    SELECT 'amount' AS column_name, amount::DOUBLE AS value FROM cur
    UNION ALL SELECT 'is_fraud', is_fraud::DOUBLE FROM cur
    UNION ALL SELECT 'latitude', CASE WHEN isnan(latitude) THEN NULL ELSE latitude END FROM cur
    UNION ALL SELECT 'longitude', CASE WHEN isnan(longitude) THEN NULL ELSE longitude END FROM cur
), stats AS (
    SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max
    FROM long WHERE value IS NOT NULL GROUP BY column_name
), names(column_name) AS (VALUES ('amount'), ('is_fraud'), ('latitude'), ('longitude'))
SELECT names.column_name, coalesce(stats.count, 0) AS count, mean, std, min, p25, p50, p75, max
FROM names LEFT JOIN stats USING (column_name)
