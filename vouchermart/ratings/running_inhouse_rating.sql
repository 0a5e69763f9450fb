-- Each merchant's in-house rating to date and over 90 days, per reporting date.
WITH votes AS (
    SELECT DISTINCT merchantid, orderid, rating, order_date
    FROM ${rating_source_nb_without_avg}
    JOIN ${dated_orders} ON orderid = orderid2
    WHERE rating BETWEEN 1 AND 5
), known AS (
    SELECT
        reporting_date, merchant_id, rating,
        if(reporting_date - order_date < 90, rating, NULL) AS recent
    FROM (SELECT DISTINCT reporting_date, merchant_id FROM outlets_open_with_deals)
    LEFT JOIN votes ON merchantid = merchant_id AND order_date <= reporting_date
    WHERE merchant_id IS NOT NULL
)
SELECT
    reporting_date,
    merchant_id,
    count(rating) AS votes_to_date,
    (round(100 * sum(rating) / count(rating))::BIGINT * 0.01)::DECIMAL(5, 2) AS rating_to_date,
    count(recent) AS votes_90d,
    (round(100 * sum(recent) / count(recent))::BIGINT * 0.01)::DECIMAL(5, 2) AS rating_90d
FROM known
GROUP BY ALL
