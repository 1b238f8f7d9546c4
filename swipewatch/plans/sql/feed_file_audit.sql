-- Each delivered file's records by outcome.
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
    file_name,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
    count(*) FILTER (outcome = 'missing_required') AS missing_required,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN vetted USING (file_name)
GROUP BY file_name
