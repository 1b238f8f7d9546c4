-- The fact of a newly built star.
WITH firsts AS (
    SELECT
        *,
        min(transaction_id) OVER (PARTITION BY cc_num_masked) AS card_first,
        min(transaction_id) OVER (PARTITION BY merchant_ca) AS merchant_first
    FROM feature_transactions
)
SELECT
    row_number() OVER (ORDER BY transaction_id) AS transaction_key,
    dense_rank() OVER (ORDER BY card_first) AS customer_key,
    dense_rank() OVER (ORDER BY merchant_first) AS merchant_key,
    CAST(strftime(trans_date_trans_time, '%Y%m%d') AS INTEGER) AS date_key,
    CASE WHEN is_fraud = 1 THEN list_position(
        ['card_not_present', 'atm_skimming', 'identity_theft', 'account_takeover', 'other_fraud'], fraud_type
    ) END AS alert_key,
    trans_num, amount_cad, is_fraud, fraud_score,
    CASE
        WHEN category IN ('shopping_net', 'misc_net', 'grocery_net') THEN 'online'
        WHEN category IN ('grocery_pos', 'gas_transport', 'misc_pos') THEN 'atm'
        ELSE 'in-store'
    END AS transaction_type,
    transaction_hour, is_weekend, amount_zscore, risk_tier
FROM firsts
