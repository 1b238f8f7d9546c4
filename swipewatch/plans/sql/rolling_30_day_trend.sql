-- Daily fraud with trailing 30-day totals.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), daily AS (
    SELECT
        full_date,
        count(transaction_key) AS total_transactions,
        count(*) FILTER (is_fraud = 1) AS fraud_count,
        CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad
    FROM days LEFT JOIN fact_transaction USING (date_key)
    GROUP BY full_date
)
SELECT
    *,
    CAST(sum(total_transactions) OVER recent AS BIGINT) AS transactions_30d,
    CAST(sum(fraud_count) OVER recent AS BIGINT) AS fraud_count_30d,
    CAST(sum(fraud_loss_cad) OVER recent AS DECIMAL(20, 2)) AS fraud_loss_30d_cad,
    CAST((20000 * fraud_count_30d + transactions_30d) // nullif(2 * transactions_30d, 0) * 0.01 AS DECIMAL(5, 2))
        AS fraud_rate_30d_pct
FROM daily
WINDOW recent AS (ORDER BY full_date RANGE INTERVAL 29 DAYS PRECEDING)
ORDER BY full_date
