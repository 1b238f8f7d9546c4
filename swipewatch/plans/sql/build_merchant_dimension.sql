-- One keyed merchant per name.
WITH firsts AS (
    SELECT * FROM feature_transactions
    QUALIFY row_number() OVER (PARTITION BY merchant_ca ORDER BY transaction_id) = 1
)
SELECT
    row_number() OVER (ORDER BY transaction_id) AS merchant_key,
    merchant_ca, category, province_code, city_ca,
    CASE WHEN category IN ('shopping_net', 'misc_net', 'grocery_net') THEN 1 ELSE 0 END AS is_high_risk_category
FROM firsts
