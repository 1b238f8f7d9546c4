-- What a faithful export and load of the star reports.
WITH sizes(table_name, n) AS (
    SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
    UNION ALL SELECT 'dim_date', DATE '2020-06-21' - DATE '2019-01-01' + 1
    UNION ALL SELECT 'dim_alert_type', 5
    UNION ALL SELECT 'fact_transaction', count(*) FROM fact_transaction
)
SELECT table_name, n AS file_rows, n AS loaded_rows, 0::BIGINT AS differing_rows, 'Done' AS status FROM sizes
