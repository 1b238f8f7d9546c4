-- Range and mean of each signal's points.
WITH capped AS (
    SELECT *, (SELECT quantile_cont(dist_km, 0.99) FROM feature_transactions) AS p99 FROM feature_transactions
), scored AS (
    SELECT
        p99,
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
    FROM capped
)
SELECT component, min(points) AS min_points, max(points) AS max_points, avg(points) AS mean_points, p99 AS distance_p99
FROM unnest(['amount', 'time', 'distance', 'city', 'weekend', 'total']) AS components(component)
LEFT JOIN (UNPIVOT scored ON COLUMNS(* EXCLUDE (p99)) INTO NAME component VALUE points) USING (component)
GROUP BY component, p99
