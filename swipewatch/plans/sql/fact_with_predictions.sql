-- Every fact with the deployed version's prediction.
SELECT
    transaction_key, fact.trans_num, customer_key, date_key, amount_cad, fact.is_fraud, fraud_score, risk_tier,
    ml_fraud_prob, ml_fraud_flag, ml_risk_tier, is_test_set
FROM fact_transaction AS fact
LEFT JOIN ml_predictions ON ml_predictions.trans_num = fact.trans_num AND model_version = 'boosted_v1'
