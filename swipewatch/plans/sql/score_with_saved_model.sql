-- Every transaction walked down every saved tree.
WITH RECURSIVE walk AS (
    SELECT transaction_id, unnest((SELECT list(node_id) FROM model_trees WHERE node_depth = 0)) AS node_id
    FROM feature_transactions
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
), scores AS (
    SELECT transaction_id, sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS ml_fraud_prob
    FROM leaves
    GROUP BY transaction_id
)
SELECT
    trans_num, is_fraud, log_odds, ml_fraud_prob,
    CAST(ml_fraud_prob >= 0.5 AS INTEGER) AS ml_fraud_flag,
    CASE WHEN ml_fraud_prob <= 0.3 THEN 'LOW' WHEN ml_fraud_prob <= 0.6 THEN 'MEDIUM' ELSE 'HIGH' END AS ml_risk_tier
FROM feature_transactions JOIN scores USING (transaction_id)
