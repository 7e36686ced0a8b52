-- fraud_episodes: a customer's frauds, split where more than 24 hours pass between two
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), f AS (
    SELECT customer_id, merchant_id, timestamp, amount, epoch_us(timestamp) AS us FROM ranked
    WHERE rn = 1 AND is_fraud = 1 AND customer_id IS NOT NULL AND merchant_id IS NOT NULL AND timestamp IS NOT NULL
      AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
), g AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY customer_id ORDER BY us) > 24 * 3600000000, true) AS starts FROM f
), e AS (
    SELECT *, sum(starts::int) OVER (PARTITION BY customer_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS episode FROM g
), s AS (
    SELECT *, min(timestamp) OVER (PARTITION BY customer_id, episode) AS started_at FROM e
)
SELECT customer_id, started_at, max(timestamp) AS ended_at, count(*) AS fraud_count,
       count(DISTINCT merchant_id) AS merchant_count, sum(amount) AS fraud_amount,
       coalesce(sum(amount) FILTER (WHERE timestamp > started_at), 0) AS avoidable_amount
FROM s GROUP BY customer_id, episode, started_at
