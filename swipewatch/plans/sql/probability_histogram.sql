-- Density of the probabilities by version and label, counted in millionths.
WITH scaled AS (
    SELECT model_version, is_fraud, CAST(ml_fraud_prob * 1000000::BIGINT AS BIGINT) AS p FROM ml_predictions
), ranges AS (
    SELECT
        model_version, is_fraud, count(*) AS n,
        min(p) - CASE WHEN min(p) = max(p) THEN 500000 ELSE 0 END AS lo,
        coalesce(nullif(max(p) - min(p), 0), 1000000) AS span
    FROM scaled
    GROUP BY model_version, is_fraud
), binned AS (
    SELECT model_version, is_fraud, p, least(60 * (p - lo) // span, 59) AS bin
    FROM scaled JOIN ranges USING (model_version, is_fraud)
), bins AS (
    SELECT *, CAST(unnest(range(60)) AS INTEGER) AS bin FROM ranges
)
SELECT
    model_version, is_fraud, bin,
    (lo + bin * span / 60) / 1000000 AS bin_start,
    count(p) AS row_count,
    row_count / (n * span / 60000000) AS density
FROM bins LEFT JOIN binned USING (model_version, is_fraud, bin)
GROUP BY model_version, is_fraud, bin, lo, span, n
