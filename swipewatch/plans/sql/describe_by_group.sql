-- Summary statistics of the z-score and the rule score by group.
WITH measured(measure, group_column, group_value, value) AS (
    SELECT 'amount_zscore', 'is_fraud', CAST(is_fraud AS VARCHAR), amount_zscore FROM feature_transactions
    UNION ALL SELECT 'fraud_score', 'is_fraud', CAST(is_fraud AS VARCHAR), fraud_score FROM feature_transactions
    UNION ALL SELECT 'fraud_score', 'risk_tier', risk_tier, fraud_score FROM feature_transactions
    UNION ALL SELECT 'fraud_score', 'fraud_type', fraud_type, fraud_score FROM feature_transactions WHERE is_fraud = 1
)
SELECT
    measure, group_column, group_value,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM measured
GROUP BY measure, group_column, group_value
