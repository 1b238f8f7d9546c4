-- Violations of each warehouse constraint in the fact export.
WITH counts AS (
    SELECT
        count(*) - count(transaction_key) AS "not_null transaction_key",
        count(*) - count(customer_key) AS "not_null customer_key",
        count(*) - count(merchant_key) AS "not_null merchant_key",
        count(*) - count(date_key) AS "not_null date_key",
        count(*) - count(trans_num) AS "not_null trans_num",
        count(*) - count(amount_cad) AS "not_null amount_cad",
        count(*) - count(is_fraud) AS "not_null is_fraud",
        count(*) - count(fraud_score) AS "not_null fraud_score",
        count(*) - count(transaction_type) AS "not_null transaction_type",
        count(*) - count(transaction_hour) AS "not_null transaction_hour",
        count(*) - count(is_weekend) AS "not_null is_weekend",
        count(*) - count(amount_zscore) AS "not_null amount_zscore",
        count(*) - count(risk_tier) AS "not_null risk_tier",
        count(transaction_key) - count(DISTINCT transaction_key) AS "unique transaction_key",
        count(trans_num) - count(DISTINCT trans_num) AS "unique trans_num",
        count(*) FILTER (length(trans_num) > 50) AS "length trans_num",
        count(*) FILTER (length(transaction_type) > 20) AS "length transaction_type",
        count(amount_cad) - count(try_cast(CAST(amount_cad AS VARCHAR) AS DECIMAL(10, 2))) AS "range amount_cad",
        count(fraud_score) - count(try_cast(CAST(fraud_score AS VARCHAR) AS DECIMAL(5, 2))) AS "range fraud_score",
        count(amount_zscore) - count(try_cast(CAST(amount_zscore AS VARCHAR) AS DECIMAL(8, 4)))
            AS "range amount_zscore",
        count(*) FILTER (transaction_hour NOT BETWEEN 0 AND 255) AS "range transaction_hour",
        count(*) FILTER (is_fraud NOT IN ('0', '1', 'True', 'False')) AS "flag is_fraud",
        count(*) FILTER (is_weekend NOT IN ('0', '1', 'True', 'False')) AS "flag is_weekend"
    FROM fact_staging
)
SELECT split_part(name, ' ', 1) AS rule, split_part(name, ' ', 2) AS column_name, violations
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE violations)
