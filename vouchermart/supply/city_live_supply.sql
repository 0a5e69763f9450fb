-- Listed and live supply per day and city.
SELECT
    reporting_date,
    redemptionaddress.citytown AS city,
    count(*) AS listing_count,
    count(*) FILTER (is_live = 1) AS live_listings,
    count(DISTINCT merchant_id) AS merchant_count,
    count(DISTINCT merchant_id) FILTER (is_live = 1) AS live_merchants,
    count(DISTINCT deal_id) FILTER (is_live = 1) AS live_deals,
    avg(is_live) AS live_share
FROM ${listing_days}
JOIN (SELECT DISTINCT * FROM merchant WHERE ispublished) ON merchantid = merchant_id
GROUP BY ALL
