-- Each category, and whether a fraud-type rule knows it.
SELECT
    category,
    CAST(category IN (
        'shopping_net', 'misc_net', 'grocery_net', 'grocery_pos', 'gas_transport', 'misc_pos', 'shopping_pos',
        'food_dining', 'entertainment', 'kids_pets', 'home', 'travel', 'health_fitness', 'personal_care'
    ) AS INTEGER) AS is_mapped,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    arg_min(merchant_ca, transaction_id) AS first_merchant
FROM localised_transactions
WHERE category IS NOT NULL
GROUP BY category
