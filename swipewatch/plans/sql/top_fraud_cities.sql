-- The ten cities with the most fraud.
WITH cities AS (
    SELECT province_code, city_ca, count(*) AS fraud_count, CAST(sum(amount_cad) AS DECIMAL(20, 2)) AS fraud_loss_cad
    FROM fact_transaction JOIN dim_customer USING (customer_key)
    WHERE is_fraud = 1
    GROUP BY province_code, city_ca
)
SELECT
    CAST(row_number() OVER (ORDER BY fraud_count DESC, fraud_loss_cad DESC, province_code, city_ca) AS INTEGER)
        AS city_rank,
    *
FROM cities
ORDER BY city_rank
LIMIT 10
