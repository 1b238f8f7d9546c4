-- The feed's good records, typed.
WITH split AS (
    SELECT file_name, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM feed_lines
    WHERE line_no <> 1 AND line_text <> ''
), records AS (
    SELECT
        file_name,
        [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN field END FOR field IN fields] AS f
    FROM split
), vetted AS (
    SELECT *, CASE
        WHEN len(f) <> 23 THEN 'wrong_width'
        WHEN list_count([f[1], f[2], f[3], f[19], f[23]]) < 5 THEN 'missing_required'
        WHEN f[23] NOT IN ('0', '1')
            OR strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2]
            OR NOT list_bool_and([regexp_full_match(n, '[+-]?\d+') FOR n IN [f[1], f[16], f[20]]])
            OR NOT list_bool_and([
                regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)') FOR n IN [f[6], f[14], f[15], f[21], f[22]]
            ]) THEN 'bad_value'
        ELSE 'accepted'
    END AS outcome
    FROM records
)
SELECT
    try_cast(f[1] AS BIGINT) AS src_row,
    try_cast(f[2] AS TIMESTAMP) AS trans_date_trans_time,
    f[3] AS cc_num,
    f[4] AS merchant,
    f[5] AS category,
    try_cast(f[6] AS DOUBLE) AS amt,
    f[7] AS first,
    f[8] AS last,
    f[9] AS gender,
    f[10] AS street,
    f[11] AS city,
    f[12] AS state,
    f[13] AS zip,
    try_cast(f[14] AS DOUBLE) AS lat,
    try_cast(f[15] AS DOUBLE) AS long,
    try_cast(f[16] AS BIGINT) AS city_pop,
    f[17] AS job,
    f[18] AS dob,
    f[19] AS trans_num,
    try_cast(f[20] AS BIGINT) AS unix_time,
    try_cast(f[21] AS DOUBLE) AS merch_lat,
    try_cast(f[22] AS DOUBLE) AS merch_long,
    try_cast(f[23] AS INTEGER) AS is_fraud
FROM vetted
WHERE outcome = 'accepted'
