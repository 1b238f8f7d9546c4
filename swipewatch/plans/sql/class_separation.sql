-- The z-score and the rule score against the label.
WITH measured AS (FROM feature_transactions UNPIVOT (value FOR measure IN (amount_zscore, fraud_score)))
SELECT
    measure,
    avg(value) FILTER (is_fraud = 0) AS legit_mean,
    avg(value) FILTER (is_fraud = 1) AS fraud_mean,
    median(value) FILTER (is_fraud = 0) AS legit_median,
    median(value) FILTER (is_fraud = 1) AS fraud_median,
    fraud_mean - legit_mean AS mean_difference,
    CASE WHEN min(value) < max(value) AND min(is_fraud) < max(is_fraud) THEN corr(value, is_fraud) END AS correlation,
    CASE WHEN correlation > 0.1 THEN 1 ELSE 0 END AS is_correlated
FROM unnest(['amount_zscore', 'fraud_score']) AS measures(measure) LEFT JOIN measured USING (measure)
GROUP BY measure
