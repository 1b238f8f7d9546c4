-- The feature stage.
WITH measured AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}')
            THEN CAST(trunc((DATE '2020-12-31' - try_cast(dob AS DATE)) / 365.25) AS INTEGER)
        END AS age,
        avg(amount_cad) OVER card AS mean,
        stddev_samp(amount_cad) OVER card * CAST(min(amount_cad) OVER card < max(amount_cad) OVER card AS INTEGER)
            AS std,
        greatest(-3, least(3, coalesce(round_even((amount_cad - mean) / nullif(std, 0) * 10000, 0) / 10000, 0)))
            AS amount_zscore,
        (SELECT quantile_cont(dist_km, 0.99) FROM localised_transactions) AS p99
    FROM localised_transactions
    WINDOW card AS (PARTITION BY cc_num_masked)
), points AS (
    SELECT
        *,
        greatest(0, least(3, amount_zscore)) / 3 * 35 AS amount,
        CASE time_of_day
            WHEN 'Late Night' THEN 25 WHEN 'Evening' THEN 12.5 WHEN 'Morning' THEN 5 WHEN 'Afternoon' THEN 2.5 ELSE 0
        END::DOUBLE AS time,
        CASE
            WHEN coalesce(p99, 0) = 0 THEN 0
            WHEN dist_km IS NOT NULL THEN least(greatest(dist_km, 0), p99) / p99 * 20
        END AS distance,
        CASE city_tier WHEN 'Metro' THEN 10 WHEN 'Large City' THEN 7 WHEN 'Mid City' THEN 4 ELSE 2 END::DOUBLE AS city,
        is_weekend * 10::DOUBLE AS weekend,
        amount + time + distance + city + weekend AS total
    FROM measured
)
SELECT
    * EXCLUDE (dob, age, mean, std, amount_zscore, p99, amount, time, distance, city, weekend, total),
    CASE
        WHEN age BETWEEN 1 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 50 THEN '36-50'
        WHEN age BETWEEN 51 AND 65 THEN '51-65'
        WHEN age BETWEEN 66 AND 120 THEN '65+'
        ELSE 'nan'
    END AS age_group,
    amount_zscore,
    CASE
        WHEN is_fraud = 0 THEN 'none'
        WHEN category IN ('shopping_net', 'misc_net', 'grocery_net') THEN 'card_not_present'
        WHEN category IN ('grocery_pos', 'gas_transport', 'misc_pos') THEN 'atm_skimming'
        WHEN category IN ('shopping_pos', 'food_dining', 'entertainment', 'kids_pets') THEN 'identity_theft'
        WHEN category IN ('home', 'travel', 'health_fitness', 'personal_care') THEN 'account_takeover'
        ELSE 'other_fraud'
    END AS fraud_type,
    round_even(total * 100, 0) / 100 AS fraud_score,
    CASE
        WHEN fraud_score <= 33 THEN 'LOW' WHEN fraud_score <= 66 THEN 'MEDIUM' WHEN fraud_score > 66 THEN 'HIGH'
        ELSE 'UNKNOWN'
    END AS risk_tier
FROM points
