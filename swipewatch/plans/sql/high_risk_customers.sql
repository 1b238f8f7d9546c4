-- The twenty customers with the most fraud.
SELECT
    cc_num_masked, age_group, province_code,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS total_fraud_loss_cad,
    CAST((CAST(200 * sum(fraud_score) FILTER (is_fraud = 1) AS BIGINT) + fraud_count)
        // nullif(2 * fraud_count, 0) * 0.01 AS DECIMAL(5, 2)) AS avg_fraud_score
FROM fact_transaction JOIN dim_customer USING (customer_key)
GROUP BY customer_key, cc_num_masked, age_group, province_code
HAVING fraud_count > 0
ORDER BY fraud_count DESC, total_fraud_loss_cad DESC, cc_num_masked
LIMIT 20
