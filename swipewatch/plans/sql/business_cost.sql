-- What the default and the tuned threshold are worth.
WITH tried AS (
    SELECT ml_predictions.*, amount_cad, CAST(unnest(range(10, 900, 5)) * 0.001 AS DECIMAL(4, 3)) AS threshold
    FROM ml_predictions JOIN fact_transaction USING (trans_num)
    WHERE is_test_set = 1
), sweep AS (
    SELECT
        model_version, threshold,
        count(*) FILTER (ml_fraud_prob >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (ml_fraud_prob >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (ml_fraud_prob < threshold AND is_fraud = 1) AS fn,
        tp + fp AS alerts,
        coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
        coalesce(avg(amount_cad) FILTER (is_fraud = 1), 0) AS avg_fraud_amount,
        fn * avg_fraud_amount + fp * 25 AS total_cost,
        tp * avg_fraud_amount AS total_saving,
        total_saving - total_cost AS net_benefit
    FROM tried
    GROUP BY model_version, threshold
), chosen AS (
    SELECT 'default' AS choice, * FROM sweep WHERE threshold = 0.5
    UNION ALL
    SELECT 'tuned', * FROM sweep QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f2 DESC, threshold) = 1
)
SELECT
    model_version, choice, threshold, tp, fp, fn, avg_fraud_amount, total_cost, total_saving, net_benefit,
    tp - first(tp) OVER model AS tp_change,
    fp - first(fp) OVER model AS fp_change,
    fn - first(fn) OVER model AS fn_change,
    net_benefit - first(net_benefit) OVER model AS net_benefit_change
FROM chosen
WINDOW model AS (PARTITION BY model_version ORDER BY choice)
