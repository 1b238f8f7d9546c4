-- The first copy of each transaction, normalised.
SELECT
    trans_num, src_row, trans_date_trans_time, cc_num,
    regexp_replace(merchant, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS merchant,
    lower(regexp_replace(category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS category,
    upper(regexp_replace(gender, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS gender,
    amt, dob, is_fraud,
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
    count(*) OVER (PARTITION BY trans_num) - 1 AS duplicates_removed
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_row) = 1
