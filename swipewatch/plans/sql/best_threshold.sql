-- Each version at the default threshold and at its best for F2.
WITH tried AS (
    SELECT ml_predictions.*, CAST(unnest(range(10, 900, 5)) * 0.001 AS DECIMAL(4, 3)) AS threshold
    FROM ml_predictions
    WHERE is_test_set = 1
), sweep AS (
    SELECT
        model_version, threshold,
        count(*) FILTER (ml_fraud_prob >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (ml_fraud_prob >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (ml_fraud_prob < threshold AND is_fraud = 1) AS fn,
        tp + fp AS alerts,
        coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall
    FROM tried
    GROUP BY model_version, threshold
), chosen AS (
    SELECT 'default' AS choice, * FROM sweep WHERE threshold = 0.5
    UNION ALL
    SELECT 'tuned', * FROM sweep QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f2 DESC, threshold) = 1
)
SELECT model_version, choice, threshold, precision, recall, f2, alerts FROM chosen
