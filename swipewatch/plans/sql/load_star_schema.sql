-- The typed facts of a star that meet the warehouse's constraints, given dimensions whose keys are unique.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM fact_transaction)
SEMI JOIN dim_customer USING (customer_key)
SEMI JOIN dim_merchant USING (merchant_key)
WHERE COLUMNS(* EXCLUDE (alert_key)) IS NOT NULL
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') BETWEEN DATE '2019-01-01' AND DATE '2020-06-21'
    AND coalesce(alert_key, 1) BETWEEN 1 AND 5
    AND length(trans_num) <= 50 AND length(transaction_type) <= 20
    AND is_fraud IN (0, 1) AND is_weekend IN (0, 1) AND transaction_hour BETWEEN 0 AND 255
QUALIFY count(*) OVER (PARTITION BY transaction_key) = 1 AND count(*) OVER (PARTITION BY trans_num) = 1
