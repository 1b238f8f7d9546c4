-- Fraud captured and rows to review in each rule tier.
SELECT
    risk_tier,
    count(transaction_id) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    coalesce(100 * row_count / (SELECT nullif(count(*), 0) FROM feature_transactions), 0) AS pct_of_rows,
    coalesce(100 * fraud_count / (SELECT nullif(sum(is_fraud), 0) FROM feature_transactions), 0) AS pct_of_all_fraud,
    coalesce(100 * fraud_count / nullif(row_count, 0), 0) AS fraud_rate_pct,
    row_count // nullif(fraud_count, 0) AS review_ratio
FROM unnest(['LOW', 'MEDIUM', 'HIGH']) AS tiers(risk_tier) LEFT JOIN feature_transactions USING (risk_tier)
GROUP BY risk_tier
