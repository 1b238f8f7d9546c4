-- Fraud by the customer's age group.
SELECT
    age_group,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct
FROM fact_transaction JOIN dim_customer USING (customer_key)
GROUP BY age_group
ORDER BY fraud_count DESC, age_group
