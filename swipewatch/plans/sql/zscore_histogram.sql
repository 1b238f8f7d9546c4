-- Transactions by bin of the z-score.
WITH bins(bin, low, high) AS (
    VALUES ('< -1', -3.01, -1), ('-1 to 0', -1, 0), ('0 to 1', 0, 1), ('1 to 2', 1, 2), ('2 to 3', 2, 3.01)
)
SELECT
    bin,
    count(transaction_id) AS row_count,
    100 * row_count / (SELECT nullif(count(*), 0) FROM feature_transactions) AS pct_of_rows
FROM bins LEFT JOIN feature_transactions
    ON amount_zscore BETWEEN low AND high AND (amount_zscore > low OR bin = '< -1')
GROUP BY bin
