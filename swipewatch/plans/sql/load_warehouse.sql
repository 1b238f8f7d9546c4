-- The fact after the export's valid, uncontested rows are added.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), typed AS (
    SELECT * REPLACE (
        try_cast(CAST(amount_cad AS VARCHAR) AS DECIMAL(10, 2)) AS amount_cad,
        try_cast(CAST(fraud_score AS VARCHAR) AS DECIMAL(5, 2)) AS fraud_score,
        try_cast(CAST(amount_zscore AS VARCHAR) AS DECIMAL(8, 4)) AS amount_zscore,
        CASE WHEN is_fraud IN ('1', 'True') THEN 1 WHEN is_fraud IN ('0', 'False') THEN 0 END AS is_fraud,
        CASE WHEN is_weekend IN ('1', 'True') THEN 1 WHEN is_weekend IN ('0', 'False') THEN 0 END AS is_weekend
    )
    FROM (SELECT DISTINCT * FROM fact_staging)
), valid AS (
    SELECT
        * REPLACE (try_cast(alert_key AS INTEGER) AS alert_key)
    FROM typed
    WHERE COLUMNS(* EXCLUDE (alert_key)) IS NOT NULL
        AND transaction_hour BETWEEN 0 AND 255
        AND length(trans_num) <= 50
        AND length(transaction_type) <= 20
        AND customer_key IN (SELECT customer_key FROM dim_customer)
        AND merchant_key IN (SELECT merchant_key FROM dim_merchant)
        AND date_key IN (SELECT date_key FROM days)
        AND (typed.alert_key IS NULL OR typed.alert_key IN (1, 2, 3, 4, 5))
    QUALIFY count(*) OVER (PARTITION BY transaction_key) = 1 AND count(*) OVER (PARTITION BY trans_num) = 1
)
SELECT * EXCLUDE (created_at) FROM fact_transaction
UNION ALL
SELECT * FROM valid
WHERE transaction_key NOT IN (SELECT transaction_key FROM fact_transaction)
    AND trans_num NOT IN (SELECT trans_num FROM fact_transaction)
