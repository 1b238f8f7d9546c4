-- Each version's four test outcomes.
SELECT
    model_version,
    count(*) FILTER (ml_fraud_prob < 0.5 AND is_fraud = 0) AS tn,
    count(*) FILTER (ml_fraud_prob >= 0.5 AND is_fraud = 0) AS fp,
    count(*) FILTER (ml_fraud_prob < 0.5 AND is_fraud = 1) AS fn,
    count(*) FILTER (ml_fraud_prob >= 0.5 AND is_fraud = 1) AS tp
FROM ml_predictions
WHERE is_test_set = 1
GROUP BY model_version
