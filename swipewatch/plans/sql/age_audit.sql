-- Range and plausibility of the holders' ages.
WITH ages AS (
    SELECT CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}')
        THEN CAST(trunc((DATE '2020-12-31' - try_cast(dob AS DATE)) / 365.25) AS INTEGER)
    END AS age
    FROM localised_transactions
)
SELECT
    count(*) AS row_count, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age,
    count(*) FILTER (age < 18) AS under_18,
    count(*) FILTER (age > 100) AS over_100,
    count(*) - count(age) AS unreadable
FROM ages
