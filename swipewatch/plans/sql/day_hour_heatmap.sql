-- Fraud in every hour of the week.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), hours AS (
    SELECT *, CAST(unnest(range(24)) AS INTEGER) AS transaction_hour FROM days
)
SELECT
    CAST(isodow(full_date) AS INTEGER) AS day_of_week,
    dayname(full_date) AS day_name,
    transaction_hour,
    count(transaction_key) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct
FROM hours LEFT JOIN fact_transaction USING (date_key, transaction_hour)
GROUP BY day_of_week, day_name, transaction_hour
ORDER BY day_of_week, transaction_hour
