-- Fraud by province in the two default periods.
WITH periods(start_date, end_date) AS (
    VALUES (DATE '2019-01-01', DATE '2020-06-21'), (DATE '2019-11-15', DATE '2020-02-29')
)
SELECT
    start_date, end_date, province_code,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct,
    avg(fraud_score) FILTER (is_fraud = 1) AS avg_fraud_score
FROM fact_transaction JOIN dim_customer USING (customer_key)
JOIN periods ON try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') BETWEEN start_date AND end_date
GROUP BY start_date, end_date, province_code
