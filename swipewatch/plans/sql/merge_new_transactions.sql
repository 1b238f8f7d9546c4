-- The fact after a batch's unseen, storable transactions are added.
WITH customers AS (
    SELECT customer_key, cc_num_masked FROM dim_customer
    UNION ALL
    SELECT
        (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY min(transaction_id)),
        cc_num_masked
    FROM feature_transactions ANTI JOIN dim_customer USING (cc_num_masked)
    GROUP BY cc_num_masked
), merchants AS (
    SELECT merchant_key, merchant_ca FROM dim_merchant
    UNION ALL
    SELECT
        (SELECT coalesce(max(merchant_key), 0) FROM dim_merchant) + row_number() OVER (ORDER BY min(transaction_id)),
        merchant_ca
    FROM feature_transactions ANTI JOIN dim_merchant USING (merchant_ca)
    GROUP BY merchant_ca
), unseen AS (
    SELECT
        transaction_id, cc_num_masked, merchant_ca, trans_num, is_fraud,
        CAST(strftime(trans_date_trans_time, '%Y%m%d') AS INTEGER) AS date_key,
        try_cast(CAST(amount_cad AS VARCHAR) AS DECIMAL(10, 2)) AS amount_cad,
        try_cast(CAST(fraud_score AS VARCHAR) AS DECIMAL(5, 2)) AS fraud_score,
        try_cast(CAST(amount_zscore AS VARCHAR) AS DECIMAL(8, 4)) AS amount_zscore
    FROM feature_transactions ANTI JOIN fact_transaction USING (trans_num)
), merged AS (
    SELECT transaction_key, customer_key, merchant_key, date_key, trans_num, amount_cad, is_fraud, 0 AS is_new
    FROM fact_transaction
    UNION ALL
    SELECT
        (SELECT coalesce(max(transaction_key), 0) FROM fact_transaction) + row_number() OVER (ORDER BY transaction_id),
        customer_key, merchant_key, date_key, trans_num, amount_cad, is_fraud, 1
    FROM unseen JOIN customers USING (cc_num_masked) JOIN merchants USING (merchant_ca)
    WHERE amount_cad IS NOT NULL AND fraud_score IS NOT NULL AND amount_zscore IS NOT NULL
        AND length(trans_num) <= 50 AND date_key BETWEEN 20190101 AND 20200621
)
SELECT * FROM merged
