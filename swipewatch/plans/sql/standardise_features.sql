-- The model features, scaled by their training statistics.
WITH positioned AS (
    SELECT
        *,
        row_number() OVER (ORDER BY trans_date_trans_time, transaction_id) - 1 AS time_position,
        count(*) OVER () * 4 // 5 AS train_rows,
        CASE
            WHEN time_position < train_rows * 4 // 5 THEN 'fit'
            WHEN time_position < train_rows THEN 'validation'
            ELSE 'test'
        END AS split
    FROM feature_transactions
), matrix AS (
    SELECT
        trans_num,
        CASE WHEN split = 'test' THEN 'test' ELSE 'train' END AS split,
        CAST(dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1 AS DOUBLE) AS category,
        CAST(dense_rank() OVER (ORDER BY coalesce(gender, 'nan')) - 1 AS DOUBLE) AS gender,
        CAST(dense_rank() OVER (ORDER BY coalesce(province_code, 'nan')) - 1 AS DOUBLE) AS province_code,
        CAST(dense_rank() OVER (ORDER BY coalesce(city_tier, 'nan')) - 1 AS DOUBLE) AS city_tier,
        CAST(coalesce(dist_km, 0) AS DOUBLE) AS dist_km,
        CAST(coalesce(amount_cad, 0) AS DOUBLE) AS amount_cad,
        CAST(coalesce(transaction_hour, 0) AS DOUBLE) AS transaction_hour,
        CAST(dense_rank() OVER (ORDER BY coalesce(transaction_day, 'nan')) - 1 AS DOUBLE) AS transaction_day,
        CAST(dense_rank() OVER (ORDER BY coalesce(transaction_month, 'nan')) - 1 AS DOUBLE) AS transaction_month,
        CAST(coalesce(is_weekend, 0) AS DOUBLE) AS is_weekend,
        CAST(dense_rank() OVER (ORDER BY coalesce(time_of_day, 'nan')) - 1 AS DOUBLE) AS time_of_day,
        CAST(coalesce(is_amount_outlier, 0) AS DOUBLE) AS is_amount_outlier,
        CAST(dense_rank() OVER (ORDER BY coalesce(amount_bin, 'nan')) - 1 AS DOUBLE) AS amount_bin,
        CAST(dense_rank() OVER (ORDER BY coalesce(age_group, 'nan')) - 1 AS DOUBLE) AS age_group,
        CAST(coalesce(amount_zscore, 0) AS DOUBLE) AS amount_zscore
    FROM positioned
), cells AS (
    UNPIVOT matrix ON COLUMNS(* EXCLUDE (trans_num, split)) INTO NAME feature VALUE value
), scaling AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT trans_num, split, feature, (value - mean) / deviation AS value FROM cells JOIN scaling USING (feature)
)
SELECT * FROM scaled PIVOT (first(value) FOR feature IN (
    'category', 'gender', 'province_code', 'city_tier', 'dist_km', 'amount_cad', 'transaction_hour',
    'transaction_day', 'transaction_month', 'is_weekend', 'time_of_day', 'is_amount_outlier', 'amount_bin',
    'age_group', 'amount_zscore'
))
