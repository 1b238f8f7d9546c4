-- Flat-map distance between holder and merchant.
SELECT
    src_row, trans_num, is_fraud,
    round_even(
        sqrt(((lat - merch_lat) * 111) ** 2 + ((long - merch_long) * 111 * cos(radians(lat))) ** 2) * 100, 0
    ) / 100 AS dist_km
FROM raw_transactions
