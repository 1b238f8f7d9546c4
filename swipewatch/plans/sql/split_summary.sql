-- Period, size and class balance of each set.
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
)
SELECT
    name AS split,
    CAST(min(trans_date_trans_time) AS DATE) AS first_date,
    CAST(max(trans_date_trans_time) AS DATE) AS last_date,
    count(transaction_id) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    row_count - fraud_count AS legit_count,
    100 * fraud_count / nullif(row_count, 0) AS fraud_pct,
    row_count / nullif(2 * fraud_count, 0) AS fraud_weight,
    row_count / nullif(2 * legit_count, 0) AS legit_weight,
    legit_count // nullif(fraud_count, 0) AS imbalance_ratio
FROM unnest(['train', 'fit', 'validation', 'test']) AS sets(name)
LEFT JOIN positioned ON name = positioned.split OR (name = 'train' AND positioned.split <> 'test')
GROUP BY name
