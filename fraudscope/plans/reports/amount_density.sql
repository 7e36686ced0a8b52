-- amount_density over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), vals AS (SELECT amount AS v FROM cur WHERE amount IS NOT NULL
), st AS (
    SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals
), prm AS (
    SELECT n, lo, hi, s * pow(n, -1.0 / 5.0) AS h FROM st WHERE n >= 2 AND s > 0
), grid AS (
    SELECT i AS point, lo + i * ((hi - lo) / 199) AS x FROM prm, generate_series(0, 199) g(i)
)
SELECT grid.point::INTEGER AS point, grid.x AS x,
       sum(exp(-((vals.v - grid.x) ^ 2) / (2 * prm.h * prm.h))) / (prm.n * prm.h * sqrt(2 * pi())) AS density
FROM grid, vals, prm GROUP BY grid.point, grid.x, prm.n, prm.h
