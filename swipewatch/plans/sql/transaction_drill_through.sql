-- Every fact with its customer, merchant, day and alert.
WITH days AS (
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) AS calendar(day)
), alerts(alert_key, fraud_label, severity) AS (
    VALUES (1, 'Card Not Present', 'HIGH'), (2, 'ATM Skimming', 'CRITICAL'), (3, 'Identity Theft', 'HIGH'),
        (4, 'Account Takeover', 'CRITICAL'), (5, 'Other Fraud', 'MEDIUM')
)
SELECT
    trans_num, age_group, dim_customer.province_code AS customer_province, merchant_ca, category, full_date,
    fraud_label, amount_cad, is_fraud, fraud_score
FROM fact_transaction JOIN dim_customer USING (customer_key)
JOIN dim_merchant USING (merchant_key)
JOIN days USING (date_key)
LEFT JOIN alerts USING (alert_key)
