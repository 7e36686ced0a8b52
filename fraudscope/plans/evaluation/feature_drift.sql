-- feature_drift
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), vals AS (
    SELECT CASE WHEN timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'baseline'
                WHEN timestamp >= TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN 'current' END AS period,
           amount, hour(timestamp AT TIME ZONE 'UTC')::DOUBLE AS hour_of_day
    FROM cur WHERE timestamp IS NOT NULL AND amount IS NOT NULL
), long AS (
    SELECT 'amount' AS feature, period, amount AS value FROM vals WHERE period IS NOT NULL
    UNION ALL SELECT 'hour_of_day', period, hour_of_day FROM vals WHERE period IS NOT NULL
), edges AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e
    FROM long WHERE period = 'baseline' GROUP BY feature
), binned AS (
    SELECT long.feature, long.period, len(list_filter(edges.e, lambda x: x < long.value)) AS bin
    FROM long JOIN edges USING (feature)
), totals AS (
    SELECT feature, count(*) FILTER (WHERE period = 'baseline') AS nb, count(*) FILTER (WHERE period = 'current') AS nc
    FROM binned GROUP BY feature
), grid AS (
    SELECT feature, g.bin FROM edges, generate_series(0, len(edges.e)::BIGINT) g(bin)
), shares AS (
    SELECT grid.feature, grid.bin,
           greatest(coalesce(count(*) FILTER (WHERE binned.period = 'baseline'), 0)::DOUBLE / nullif(totals.nb, 0), 0.0001) AS b,
           greatest(coalesce(count(*) FILTER (WHERE binned.period = 'current'), 0)::DOUBLE / nullif(totals.nc, 0), 0.0001) AS c
    FROM grid JOIN totals USING (feature) LEFT JOIN binned ON binned.feature = grid.feature AND binned.bin = grid.bin
    GROUP BY grid.feature, grid.bin, totals.nb, totals.nc
)
SELECT feature, sum((c - b) * ln(c / b)) AS psi, sum((c - b) * ln(c / b)) > 0.2 AS drift_detected
FROM shares GROUP BY feature
