-- Fraud by type and category.
SELECT
    fraud_type, category,
    count(*) AS fraud_count,
    100 * sum(fraud_count) OVER (PARTITION BY fraud_type) / sum(fraud_count) OVER () AS type_pct_of_fraud
FROM feature_transactions
WHERE is_fraud = 1
GROUP BY fraud_type, category
QUALIFY category IS NOT NULL
ORDER BY fraud_count DESC, fraud_type, category
