-- Interquartile bounds of the amounts, and the fraud outside them.
WITH kept AS (
    SELECT *, round_even(amt * 1.37::DOUBLE * 100, 0) / 100 AS amount_cad
    FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_row) = 1
), bounds AS (
    SELECT
        quantile_cont(amount_cad, 0.25) AS q1,
        quantile_cont(amount_cad, 0.75) AS q3,
        CASE WHEN q1 IS NOT NULL THEN greatest(0, q1 - 1.5 * (q3 - q1)) END AS lower_bound,
        q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM kept
), marked AS (
    SELECT *, amount_cad NOT BETWEEN (SELECT lower_bound FROM bounds) AND (SELECT upper_bound FROM bounds) AS outside
    FROM kept
), counts AS (
    SELECT
        count(*) FILTER (outside) AS outliers,
        count(*) FILTER (outside AND is_fraud = 1) AS fraud_outliers,
        count(*) FILTER (is_fraud = 1) AS fraud_count,
        coalesce(100 * fraud_outliers / nullif(fraud_count, 0), 0) AS pct_of_fraud
    FROM marked
)
SELECT * FROM bounds POSITIONAL JOIN counts
