-- Overview of the uncleaned records.
WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM raw_transactions),
per_column AS (UNPIVOT gaps ON COLUMNS(*) INTO NAME name VALUE missing)
SELECT
    count(*) AS row_count,
    (SELECT CAST(count(*) AS INTEGER) FROM per_column) AS column_count,
    count(*) - count(DISTINCT trans_num) AS duplicate_rows,
    (SELECT CAST(sum(missing) AS BIGINT) FROM per_column) AS null_cells,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud = 0) AS legit_count,
    100 * fraud_count / nullif(row_count, 0) AS fraud_rate_pct,
    legit_count // nullif(fraud_count, 0) AS imbalance_ratio,
    min(trans_date_trans_time) AS first_time,
    max(trans_date_trans_time) AS last_time,
    count(DISTINCT cc_num) AS distinct_cards,
    count(DISTINCT merchant) AS distinct_merchants
FROM raw_transactions
