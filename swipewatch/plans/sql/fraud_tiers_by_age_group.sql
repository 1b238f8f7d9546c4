-- Each age group's fraud by rule tier.
SELECT
    age_group,
    count(*) FILTER (risk_tier = 'LOW') AS low_count,
    count(*) FILTER (risk_tier = 'MEDIUM') AS medium_count,
    count(*) FILTER (risk_tier = 'HIGH') AS high_count,
    count(*) FILTER (risk_tier NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS unknown_count
FROM feature_transactions
WHERE is_fraud = 1 AND age_group IS NOT NULL
GROUP BY age_group
