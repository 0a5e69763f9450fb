-- Billing on live days by category and half-star band.
WITH bands AS (
    SELECT tomemberid AS merchantid, (floor(2 * avg(rating)) / 2)::DECIMAL(2, 1) AS rating_band
    FROM ratings_and_reviews
    WHERE rating BETWEEN 1 AND 5 AND source IN ('INHOUSE', 'ZOMATO', 'TRIPADVISOR')
    GROUP BY tomemberid
)
SELECT
    categoryid AS category,
    rating_band,
    count(DISTINCT merchantid) AS merchant_count,
    count(*) AS live_days,
    count(*) FILTER (line_count > 0) AS selling_days,
    sum(days.gb)::DECIMAL(18, 2) AS gb,
    sum(days.gb)::DOUBLE / count(*) AS gb_per_live_day
FROM ${outlet_day_sales} AS days
LEFT JOIN bands USING (merchantid)
LEFT JOIN deal ON _id = dealid
WHERE is_live = 1
GROUP BY categoryid, rating_band
