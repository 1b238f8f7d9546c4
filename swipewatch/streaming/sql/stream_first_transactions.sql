-- The first copy of each transaction, masked, once the stream has caught up.
SELECT
    trans_num, src_row, trans_date_trans_time,
    sha256(cc_num) AS cc_num_masked,
    lower(regexp_replace(category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS category,
    round_even(amt * 1.37::DOUBLE * 100, 0) / 100 AS amount_cad,
    is_fraud
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY src_row) = 1
