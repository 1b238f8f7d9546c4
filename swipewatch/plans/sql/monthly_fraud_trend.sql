-- Fraud by month.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
)
SELECT
    CAST(year(full_date) AS INTEGER) AS year,
    CAST(month(full_date) AS INTEGER) AS month_num,
    monthname(full_date) AS month_name,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct
FROM fact_transaction JOIN days USING (date_key)
GROUP BY year, month_num, month_name
ORDER BY year, month_num
