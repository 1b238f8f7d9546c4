-- The calendar with each day's transactions.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), counts AS (
    SELECT CAST(trans_date_trans_time AS DATE) AS full_date, count(*) AS n FROM feature_transactions GROUP BY ALL
)
SELECT
    date_key, full_date,
    CAST(year(full_date) AS INTEGER) AS year,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(month(full_date) AS INTEGER) AS month_num,
    monthname(full_date) AS month_name,
    CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
    CAST(isodow(full_date) AS INTEGER) AS day_of_week,
    dayname(full_date) AS day_name,
    CAST(day_of_week >= 6 AS INTEGER) AS is_weekend,
    CAST(strftime(full_date, '%m-%d') IN ('01-01', '07-01', '11-11', '12-25', '12-26') AS INTEGER) AS is_holiday_ca,
    coalesce(n, 0) AS transactions
FROM days LEFT JOIN counts USING (full_date)
