-- The label by outlier flag, age group and rule tier.
WITH as_text AS (
    SELECT is_fraud, CAST(is_amount_outlier AS VARCHAR) AS is_amount_outlier, age_group, risk_tier
    FROM feature_transactions
)
SELECT
    column_name, value,
    count(*) FILTER (is_fraud = 0) AS legit_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) AS total,
    100 * fraud_count / total AS fraud_rate_pct
FROM as_text UNPIVOT (value FOR column_name IN (is_amount_outlier, age_group, risk_tier))
GROUP BY column_name, value
