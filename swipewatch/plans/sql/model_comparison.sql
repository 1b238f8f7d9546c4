-- Each version's test metrics. ROC-AUC is the rank-sum statistic, with mean ranks for ties.
WITH ranked AS (
    SELECT
        *,
        avg(is_fraud) OVER (PARTITION BY model_version ORDER BY ml_fraud_prob DESC) AS precision_here,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM ml_predictions
    WHERE is_test_set = 1
    WINDOW rising AS (PARTITION BY model_version ORDER BY ml_fraud_prob)
), measured AS (
    SELECT
        model_version,
        count(*) FILTER (ml_fraud_prob >= 0.5 AND is_fraud = 1) AS tp,
        count(*) FILTER (ml_fraud_prob >= 0.5 AND is_fraud = 0) AS fp,
        count(*) FILTER (ml_fraud_prob < 0.5 AND is_fraud = 1) AS fn,
        count(*) FILTER (ml_fraud_prob < 0.5 AND is_fraud = 0) AS tn,
        coalesce(avg(precision_here) FILTER (is_fraud = 1), 0) AS pr_auc,
        (sum(mean_rank * is_fraud) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
        coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall
    FROM ranked
    GROUP BY model_version
), rounded AS (
    SELECT
        model_version,
        CAST(round_even(CAST(COLUMNS('auc|f2|precision|recall') AS DECIMAL(18, 14)), 4) AS DECIMAL(5, 4))
    FROM measured
)
SELECT
    *,
    CAST(row_number() OVER (
        ORDER BY pr_auc DESC, list_position(['logistic_v1', 'forest_v1', 'boosted_v1'], model_version), model_version
    ) = 1 AS INTEGER) AS is_best,
    CAST(pr_auc - (SELECT pr_auc FROM rounded WHERE model_version = 'logistic_v1') AS DECIMAL(5, 4))
        AS gain_over_baseline
FROM rounded
