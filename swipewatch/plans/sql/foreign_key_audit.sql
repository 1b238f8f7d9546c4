-- Null and orphan foreign keys of the fact export.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), uses(key_column, is_null, is_known) AS (
    SELECT 'customer_key', customer_key IS NULL, customer_key IN (SELECT customer_key FROM dim_customer)
    FROM fact_staging
    UNION ALL
    SELECT 'merchant_key', merchant_key IS NULL, merchant_key IN (SELECT merchant_key FROM dim_merchant)
    FROM fact_staging
    UNION ALL
    SELECT 'date_key', date_key IS NULL, date_key IN (SELECT date_key FROM days) FROM fact_staging
    UNION ALL
    SELECT 'alert_key', alert_key IS NULL, alert_key IN (1, 2, 3, 4, 5) FROM fact_staging
)
SELECT
    key_column,
    count(*) FILTER (is_null) AS null_count,
    count(*) FILTER (NOT is_null AND NOT is_known) AS orphan_count,
    CAST(orphan_count = 0 AND (null_count = 0 OR key_column = 'alert_key') AS INTEGER) AS is_valid
FROM unnest(['customer_key', 'merchant_key', 'date_key', 'alert_key']) AS keys(key_column)
LEFT JOIN uses USING (key_column)
GROUP BY key_column
