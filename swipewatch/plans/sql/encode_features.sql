-- The model features, with text as codes.
SELECT
    trans_num,
    CAST(dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1 AS INTEGER) AS category,
    CAST(dense_rank() OVER (ORDER BY coalesce(gender, 'nan')) - 1 AS INTEGER) AS gender,
    CAST(dense_rank() OVER (ORDER BY coalesce(province_code, 'nan')) - 1 AS INTEGER) AS province_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(city_tier, 'nan')) - 1 AS INTEGER) AS city_tier,
    dist_km,
    amount_cad,
    transaction_hour,
    CAST(dense_rank() OVER (ORDER BY coalesce(transaction_day, 'nan')) - 1 AS INTEGER) AS transaction_day,
    CAST(dense_rank() OVER (ORDER BY coalesce(transaction_month, 'nan')) - 1 AS INTEGER) AS transaction_month,
    is_weekend,
    CAST(dense_rank() OVER (ORDER BY coalesce(time_of_day, 'nan')) - 1 AS INTEGER) AS time_of_day,
    is_amount_outlier,
    CAST(dense_rank() OVER (ORDER BY coalesce(amount_bin, 'nan')) - 1 AS INTEGER) AS amount_bin,
    CAST(dense_rank() OVER (ORDER BY coalesce(age_group, 'nan')) - 1 AS INTEGER) AS age_group,
    amount_zscore,
    is_fraud
FROM feature_transactions
