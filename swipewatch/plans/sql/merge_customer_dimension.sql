-- The customer dimension after a batch's new cards are added.
WITH firsts AS (
    SELECT * FROM feature_transactions
    QUALIFY row_number() OVER (PARTITION BY cc_num_masked ORDER BY transaction_id) = 1
)
SELECT *, 0 AS is_new FROM dim_customer
UNION ALL
SELECT
    (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY transaction_id),
    cc_num_masked, age_group, gender, province_code, city_ca, postal_code, 'credit', 1
FROM firsts ANTI JOIN dim_customer USING (cc_num_masked)
