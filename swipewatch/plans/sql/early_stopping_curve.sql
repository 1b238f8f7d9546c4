-- Validation average precision after each saved tree, until patience runs out.
WITH RECURSIVE positioned AS (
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
), walk AS (
    SELECT transaction_id, unnest((SELECT list(node_id) FROM model_trees WHERE node_depth = 0)) AS node_id
    FROM positioned
    WHERE split = 'validation'
    UNION ALL
    SELECT transaction_id, CASE
        WHEN CASE feature
            WHEN 'category' THEN list_contains(left_values, category)
            WHEN 'gender' THEN list_contains(left_values, gender)
            WHEN 'province_code' THEN list_contains(left_values, province_code)
            WHEN 'city_tier' THEN list_contains(left_values, city_tier)
            WHEN 'dist_km' THEN dist_km < threshold
            WHEN 'amount_cad' THEN amount_cad < threshold
            WHEN 'transaction_hour' THEN transaction_hour < threshold
            WHEN 'transaction_day' THEN list_contains(left_values, transaction_day)
            WHEN 'transaction_month' THEN list_contains(left_values, transaction_month)
            WHEN 'is_weekend' THEN is_weekend < threshold
            WHEN 'time_of_day' THEN list_contains(left_values, time_of_day)
            WHEN 'is_amount_outlier' THEN is_amount_outlier < threshold
            WHEN 'amount_bin' THEN list_contains(left_values, amount_bin)
            WHEN 'age_group' THEN list_contains(left_values, age_group)
            WHEN 'amount_zscore' THEN amount_zscore < threshold
        END THEN left_id
        ELSE right_id
    END
    FROM walk JOIN model_trees USING (node_id) JOIN feature_transactions USING (transaction_id)
    WHERE feature <> 'leaf'
), leaves AS (
    SELECT transaction_id, tree_no, leaf_value FROM walk JOIN model_trees USING (node_id) WHERE feature = 'leaf'
), staged AS (
    SELECT tree_no, is_fraud, sum(leaf_value) OVER (PARTITION BY transaction_id ORDER BY tree_no) AS score
    FROM leaves JOIN feature_transactions USING (transaction_id)
), ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY tree_no ORDER BY score DESC) AS precision FROM staged
), curve AS (
    SELECT tree_no, coalesce(avg(precision) FILTER (is_fraud = 1), 0) AS pr_auc
    FROM (SELECT DISTINCT tree_no FROM model_trees) LEFT JOIN ranked USING (tree_no)
    GROUP BY tree_no
), tracked AS (
    SELECT *, arg_max(tree_no, (round(pr_auc, 12), -tree_no)) OVER (ORDER BY tree_no) AS best FROM curve
)
SELECT tree_no, pr_auc, CAST(tree_no = max(best) OVER () AS INTEGER) AS is_best
FROM tracked
WHERE tree_no <= ALL (SELECT tree_no FROM tracked WHERE tree_no - best >= 20)
