-- Each amount against all amounts of its card.
SELECT
    transaction_id, cc_num_masked,
    count(amount_cad) OVER card AS card_amounts,
    avg(amount_cad) OVER card AS card_mean,
    stddev_samp(amount_cad) OVER card * CAST(min(amount_cad) OVER card < max(amount_cad) OVER card AS INTEGER)
        AS card_std,
    greatest(-3, least(3, coalesce(round_even((amount_cad - card_mean) / nullif(card_std, 0) * 10000, 0) / 10000, 0)))
        AS amount_zscore
FROM localised_transactions
WINDOW card AS (PARTITION BY cc_num_masked)
