-- Headline figures. Integer division rounds the rate and the mean half up.
SELECT
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct,
    CAST(coalesce(sum(amount_cad), 0) AS DECIMAL(20, 2)) AS total_amount_cad,
    CAST((CAST(200 * sum(fraud_score) FILTER (is_fraud = 1) AS BIGINT) + fraud_count)
        // nullif(2 * fraud_count, 0) * 0.01 AS DECIMAL(5, 2)) AS avg_fraud_score
FROM fact_transaction
