-- Summary statistics of amounts and distances.
WITH measured(column_name, value) AS (
    SELECT 'amt', amt FROM raw_transactions
    UNION ALL SELECT 'amount_cad', amount_cad FROM feature_transactions
    UNION ALL SELECT 'dist_km', dist_km FROM feature_transactions
)
SELECT
    column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM unnest(['amt', 'amount_cad', 'dist_km']) AS described(column_name) LEFT JOIN measured USING (column_name)
GROUP BY column_name
