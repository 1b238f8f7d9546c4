-- The columns of the localised stage that are not drawn at random.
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
)
SELECT
    row_number() OVER (ORDER BY src_row) - 1 AS transaction_id,
    trans_date_trans_time,
    lower(regexp_replace(category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS category,
    upper(regexp_replace(gender, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS gender,
    dob, trans_num, is_fraud,
    CASE
        WHEN state IN ('AK', 'CA', 'HI', 'NV', 'OR', 'WA') THEN 'BC'
        WHEN state IN ('AL', 'AZ', 'CO', 'ID', 'MT', 'NM', 'OK', 'TX', 'UT', 'WY') THEN 'AB'
        WHEN state IN ('AR', 'IA', 'MN', 'WI') THEN 'MB'
        WHEN state IN ('KS', 'NE', 'ND', 'SD') THEN 'SK'
        WHEN state IN ('LA', 'MS') THEN 'QC'
        WHEN state IN ('DE', 'ME', 'VT') THEN 'NB'
        WHEN state IN ('NH', 'RI', 'SC') THEN 'NS'
        ELSE 'ON'
    END AS province_code,
    CASE
        WHEN city_pop >= 1000000 THEN 'Metro'
        WHEN city_pop >= 100000 THEN 'Large City'
        WHEN city_pop >= 30000 THEN 'Mid City'
        ELSE 'Small Town'
    END AS city_tier,
    amount_cad,
    sha256(cc_num) AS cc_num_masked,
    hour(trans_date_trans_time) AS transaction_hour,
    dayname(trans_date_trans_time) AS transaction_day,
    monthname(trans_date_trans_time) AS transaction_month,
    CAST(isodow(trans_date_trans_time) >= 6 AS INTEGER) AS is_weekend,
    ['Late Night', 'Morning', 'Afternoon', 'Evening'][transaction_hour // 6 + 1] AS time_of_day,
    CAST(coalesce(outside, false) AS INTEGER) AS is_amount_outlier,
    CASE
        WHEN amount_cad > 500 THEN '$500+'
        WHEN amount_cad > 200 THEN '$200-500'
        WHEN amount_cad > 100 THEN '$100-200'
        WHEN amount_cad > 50 THEN '$50-100'
        WHEN amount_cad > 20 THEN '$20-50'
        WHEN amount_cad > 0 THEN '$0-20'
        ELSE 'nan'
    END AS amount_bin
FROM marked
