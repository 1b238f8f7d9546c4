-- Test outcomes by province, category and month.
WITH matched AS (
    SELECT
        model_version, ml_fraud_flag, ml_predictions.is_fraud, amount_cad,
        dim_customer.province_code AS province, category, left(CAST(date_key AS VARCHAR), 6) AS month
    FROM ml_predictions JOIN fact_transaction USING (trans_num)
    JOIN dim_customer USING (customer_key)
    JOIN dim_merchant USING (merchant_key)
    WHERE is_test_set = 1
)
SELECT
    model_version, segment_type, segment,
    count(*) FILTER (ml_fraud_flag = 1 AND is_fraud = 1) AS tp,
    count(*) FILTER (ml_fraud_flag = 1 AND is_fraud = 0) AS fp,
    count(*) FILTER (ml_fraud_flag = 0 AND is_fraud = 1) AS fn,
    count(*) FILTER (ml_fraud_flag = 0 AND is_fraud = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    CAST(coalesce(sum(amount_cad) FILTER (ml_fraud_flag = 0 AND is_fraud = 1), 0) AS DECIMAL(20, 2)) AS missed_loss_cad
FROM matched UNPIVOT (segment FOR segment_type IN (province, category, month))
GROUP BY model_version, segment_type, segment
