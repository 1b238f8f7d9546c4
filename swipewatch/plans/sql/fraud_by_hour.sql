-- Fraud by hour of the day.
SELECT
    transaction_hour,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct,
    CAST((20000 * fraud_count + sum(fraud_count) OVER ()) // nullif(2 * sum(fraud_count) OVER (), 0) * 0.01
        AS DECIMAL(5, 2)) AS pct_of_all_fraud
FROM fact_transaction
GROUP BY transaction_hour
ORDER BY transaction_hour
