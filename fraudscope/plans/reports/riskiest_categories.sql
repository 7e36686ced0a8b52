-- riskiest_categories over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), cur AS (
    SELECT * EXCLUDE (rn, amount), CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM ranked WHERE rn = 1
), per_category AS (
    SELECT merchant_category AS category, count(*) AS labelled_count, avg(is_fraud) AS fraud_rate
    FROM cur WHERE merchant_category IS NOT NULL AND is_fraud IS NOT NULL
    GROUP BY 1 HAVING count(*) > 100
)
SELECT * FROM (
    SELECT category, labelled_count, fraud_rate,
           row_number() OVER (ORDER BY fraud_rate DESC, category)::INTEGER AS rank
    FROM per_category) WHERE rank <= 15
