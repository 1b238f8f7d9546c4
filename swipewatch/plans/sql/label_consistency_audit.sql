-- Rows whose stored columns contradict each other.
SELECT 'legit_with_fraud_type' AS rule, count(*) AS violations, min(transaction_id) AS first_transaction_id
FROM feature_transactions
WHERE is_fraud = 0 AND fraud_type <> 'none'
UNION ALL
SELECT 'unknown_tier', count(*), min(transaction_id) FROM feature_transactions WHERE risk_tier = 'UNKNOWN'
