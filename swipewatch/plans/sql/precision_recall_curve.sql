-- Precision and recall at every distinct test probability.
SELECT DISTINCT
    model_version,
    ml_fraud_prob AS threshold,
    count(*) OVER flagged AS alerts,
    sum(is_fraud) OVER flagged / alerts AS precision,
    coalesce(sum(is_fraud) OVER flagged / nullif(sum(is_fraud) OVER model, 0), 0) AS recall,
    avg(is_fraud) OVER model AS no_skill
FROM ml_predictions
WHERE is_test_set = 1
WINDOW model AS (PARTITION BY model_version), flagged AS (PARTITION BY model_version ORDER BY ml_fraud_prob DESC)
