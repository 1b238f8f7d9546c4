-- Fraud by alert type.
WITH alerts(alert_key, fraud_label, severity) AS (
    VALUES (1, 'Card Not Present', 'HIGH'), (2, 'ATM Skimming', 'CRITICAL'), (3, 'Identity Theft', 'HIGH'),
        (4, 'Account Takeover', 'CRITICAL'), (5, 'Other Fraud', 'MEDIUM')
)
SELECT
    alert_key, fraud_label, severity,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + sum(fraud_count) OVER ()) // nullif(2 * sum(fraud_count) OVER (), 0) * 0.01
        AS DECIMAL(5, 2)) AS pct_of_all_fraud
FROM fact_transaction JOIN alerts USING (alert_key)
WHERE is_fraud = 1
GROUP BY alert_key, fraud_label, severity
ORDER BY alert_key
