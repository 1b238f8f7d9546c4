-- Each version's precision, recall and F1 by class.
WITH decided AS (
    SELECT model_version, is_fraud, CAST(ml_fraud_prob >= 0.5 AS INTEGER) AS predicted, unnest([0, 1]) AS label
    FROM ml_predictions
    WHERE is_test_set = 1
), classes AS (
    SELECT
        model_version,
        ['legitimate', 'fraud'][label + 1] AS class_name,
        coalesce(avg(CAST(is_fraud = label AS INTEGER)) FILTER (predicted = label), 0) AS precision,
        coalesce(avg(CAST(predicted = label AS INTEGER)) FILTER (is_fraud = label), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (is_fraud = label) AS support,
        avg(CAST(predicted = is_fraud AS INTEGER)) AS accuracy
    FROM decided
    GROUP BY model_version, label
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT), max(accuracy)
FROM classes
GROUP BY model_version
UNION ALL
SELECT
    model_version, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), CAST(sum(support) AS BIGINT), max(accuracy)
FROM classes
GROUP BY model_version
