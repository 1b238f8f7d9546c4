-- The predictions after each delivered version is replaced.
WITH valid AS (
    SELECT DISTINCT * FROM score_batch SEMI JOIN fact_transaction USING (trans_num) WHERE fraud_prob BETWEEN 0 AND 1
)
SELECT trans_num, model_version, is_fraud, ml_fraud_prob, ml_fraud_flag, ml_risk_tier, is_test_set
FROM ml_predictions ANTI JOIN valid USING (model_version)
UNION ALL
SELECT
    trans_num, model_version, is_fraud,
    CAST(round_even(fraud_prob * 1000000, 0) / 1000000 AS DECIMAL(8, 6)),
    CAST(fraud_prob >= 0.5 AS INTEGER),
    CASE WHEN fraud_prob <= 0.3 THEN 'LOW' WHEN fraud_prob <= 0.6 THEN 'MEDIUM' ELSE 'HIGH' END,
    is_test_set
FROM valid
