-- Rows, flags and fraud by model tier.
WITH tiers AS (
    SELECT model_version AS version, count(*) AS version_rows, unnest(['LOW', 'MEDIUM', 'HIGH', 'ALL']) AS tier
    FROM ml_predictions
    GROUP BY model_version
)
SELECT
    version AS model_version,
    tier AS ml_risk_tier,
    count(prediction_id) AS row_count,
    count(*) FILTER (ml_fraud_flag = 1) AS flagged,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    100 * row_count / version_rows AS pct_of_rows,
    coalesce(100 * flagged / nullif(row_count, 0), 0) AS flagged_pct,
    coalesce(100 * fraud_count / nullif(row_count, 0), 0) AS fraud_pct
FROM tiers LEFT JOIN ml_predictions AS scored ON version = scored.model_version AND tier IN (scored.ml_risk_tier, 'ALL')
GROUP BY version, tier, version_rows
