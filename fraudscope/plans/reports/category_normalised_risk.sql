-- category_normalised_risk over the current version of each transaction
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txns
), labelled AS (
    SELECT merchant_category, is_fraud,
           regexp_replace(lower(regexp_replace(merchant_category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '[ _]+', '_', 'g') AS name
    FROM ranked WHERE rn = 1 AND is_fraud IS NOT NULL
), codes AS (
    SELECT code, min(name) AS coded FROM (
        SELECT code, regexp_replace(lower(regexp_replace(category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '[ _]+', '_', 'g') AS name
        FROM category_codes)
    WHERE name != '' GROUP BY code
), named AS (
    SELECT merchant_category, is_fraud, CASE WHEN regexp_full_match(name, '[0-9]{4}') THEN coalesce(coded, name) ELSE name END AS category
    FROM labelled LEFT JOIN codes ON name = code WHERE name != ''
), merged AS (
    SELECT category, count(*) AS labelled_count, avg(is_fraud) AS fraud_rate FROM named GROUP BY 1
)
SELECT merchant_category, category, count(*) AS stored_count, avg(is_fraud) AS stored_fraud_rate,
       any_value(labelled_count) AS labelled_count, any_value(fraud_rate) AS fraud_rate
FROM named JOIN merged USING (category) GROUP BY 1, 2
