-- One keyed customer per card.
WITH firsts AS (
    SELECT * FROM feature_transactions
    QUALIFY row_number() OVER (PARTITION BY cc_num_masked ORDER BY transaction_id) = 1
)
SELECT
    row_number() OVER (ORDER BY transaction_id) AS customer_key,
    cc_num_masked, age_group, gender, province_code, city_ca, postal_code, 'credit' AS account_type
FROM firsts
