-- Every reported or selling day of each listing.
WITH sales AS (
    SELECT
        order_date AS activity_date, merchantid, dealid,
        count(*) AS sold, sum(line_gb) AS billed, sum(line_gr) AS earned
    FROM ${paid_lines}
    WHERE order_date IS NOT NULL AND merchantid IS NOT NULL AND dealid IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT *
    FROM ${listing_days} AS reports(merchantid, dealid, activity_date, is_live)
    FULL JOIN sales USING (activity_date, merchantid, dealid)
)
SELECT
    days.activity_date,
    days.merchantid,
    days.dealid,
    is_live,
    coalesce(days.sold, 0) AS line_count,
    coalesce(days.billed, 0)::DECIMAL(18, 2) AS gb,
    coalesce(days.earned, 0)::DECIMAL(18, 4) AS gr,
    (days.activity_date - sales.activity_date)::INT AS days_since_sale
FROM days
ASOF LEFT JOIN sales
    ON sales.merchantid = days.merchantid
    AND sales.dealid = days.dealid
    AND days.activity_date >= sales.activity_date
