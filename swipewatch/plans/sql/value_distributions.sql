-- Counts and ranks of the categorical values.
WITH as_text AS (SELECT * REPLACE (CAST(is_fraud AS VARCHAR) AS is_fraud) FROM feature_transactions)
SELECT
    column_name, value,
    count(*) AS row_count,
    100 * row_count / (SELECT nullif(count(*), 0) FROM feature_transactions) AS pct_of_rows,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INTEGER) AS value_rank
FROM as_text UNPIVOT (
    value FOR column_name IN (is_fraud, category, province_code, city_tier, amount_bin, age_group,
        fraud_type, risk_tier)
)
GROUP BY column_name, value
