-- Transactions and fraud by ten points of the rule score.
SELECT
    low || '-' || (low + 10) AS bin,
    count(transaction_id) AS row_count,
    100 * row_count / (SELECT nullif(count(*), 0) FROM feature_transactions) AS pct_of_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_count
FROM range(0, 100, 10) AS bins(low) LEFT JOIN feature_transactions
    ON fraud_score BETWEEN low AND low + 10 AND (fraud_score > low OR low = 0)
GROUP BY low
