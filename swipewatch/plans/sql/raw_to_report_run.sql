-- Fraud by province, straight from raw transactions.
WITH kept AS (
    SELECT
        src_row, trans_num, cc_num, is_fraud, trans_date_trans_time,
        round_even(amt * 1.37::DOUBLE * 100, 0) / 100 AS amount_cad,
        CASE
            WHEN state IN ('AK', 'CA', 'HI', 'NV', 'OR', 'WA') THEN 'BC'
            WHEN state IN ('AL', 'AZ', 'CO', 'ID', 'MT', 'NM', 'OK', 'TX', 'UT', 'WY') THEN 'AB'
            WHEN state IN ('AR', 'IA', 'MN', 'WI') THEN 'MB'
            WHEN state IN ('KS', 'NE', 'ND', 'SD') THEN 'SK'
            WHEN state IN ('LA', 'MS') THEN 'QC'
            WHEN state IN ('DE', 'ME', 'VT') THEN 'NB'
            WHEN state IN ('NH', 'RI', 'SC') THEN 'NS'
            ELSE 'ON'
        END AS province_code
    FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_row) = 1
), facts AS (
    SELECT
        trans_num, is_fraud,
        CAST(trans_date_trans_time AS DATE) AS day,
        try_cast(amount_cad AS DECIMAL(10, 2)) AS amount_cad,
        first(province_code) OVER (PARTITION BY cc_num ORDER BY src_row) AS province_code
    FROM kept
)
SELECT
    province_code,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount_cad) FILTER (is_fraud = 1), 0) AS DECIMAL(20, 2)) AS fraud_loss_cad,
    CAST((20000 * fraud_count + total_transactions) // nullif(2 * total_transactions, 0) * 0.01
        AS DECIMAL(5, 2)) AS fraud_rate_pct
FROM facts
WHERE amount_cad IS NOT NULL AND length(trans_num) <= 50 AND day BETWEEN DATE '2019-01-01' AND DATE '2020-06-21'
GROUP BY province_code
