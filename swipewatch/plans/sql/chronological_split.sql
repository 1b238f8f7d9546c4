-- Each transaction's position in time and its set.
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
SELECT trans_num, trans_date_trans_time, time_position, split, is_fraud FROM positioned
