-- The rows of each merchant and deal in the final merchant table, against its days there.
SELECT
    merchantid::BIGINT AS merchant_id,
    dealid::BIGINT AS deal_id,
    count(DISTINCT (merchant_chainid, merchant_baid, dealtype, is_raffle)) AS catalog_rows,
    count(DISTINCT date) AS reported_days,
    count(DISTINCT date) FILTER (is_live = 1) AS live_days,
    count(*) AS final_rows,
    count(*) FILTER (is_live = 1) AS final_live_rows,
    final_rows / reported_days AS rows_per_day
FROM ${merchant_final}
GROUP BY merchantid, dealid
