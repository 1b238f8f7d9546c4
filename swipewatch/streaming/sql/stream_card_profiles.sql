-- Each card's baseline and latest transaction, once the stream has caught up.
WITH profiles AS (
    SELECT
        cc_num_masked,
        count(*) OVER card AS transactions,
        avg(amount_cad) OVER card AS mean_amount,
        stddev_samp(amount_cad) OVER card * CAST(min(amount_cad) OVER card < max(amount_cad) OVER card AS INTEGER)
            AS std_amount,
        trans_num AS last_trans_num,
        trans_date_trans_time AS last_time,
        amount_cad
    FROM localised_transactions
    WINDOW card AS (PARTITION BY cc_num_masked)
    QUALIFY row_number() OVER (card ORDER BY trans_date_trans_time DESC, transaction_id DESC) = 1
)
SELECT
    * EXCLUDE (amount_cad),
    greatest(-3, least(3, coalesce(
        round_even((amount_cad - mean_amount) / nullif(std_amount, 0) * 10000, 0) / 10000, 0
    ))) AS last_zscore
FROM profiles
