-- Each amount against the strictly earlier amounts of its card.
SELECT
    transaction_id,
    count(amount_cad) OVER past AS prior_amounts,
    avg(amount_cad) OVER past AS prior_mean,
    stddev_samp(amount_cad) OVER past * CAST(min(amount_cad) OVER past < max(amount_cad) OVER past AS INTEGER)
        AS prior_std,
    greatest(-3, least(3, coalesce(round_even((amount_cad - prior_mean) / nullif(prior_std, 0) * 10000, 0) / 10000, 0)))
        AS amount_zscore
FROM localised_transactions
WINDOW past AS (
    PARTITION BY cc_num_masked ORDER BY epoch_us(trans_date_trans_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
