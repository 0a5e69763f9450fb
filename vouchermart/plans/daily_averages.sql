-- The mean in-house rating by order date, merchant and deal; each copy of a header counts.
SELECT
    epoch_ms(createdat + 19800000)::DATE AS date_,
    merchantid,
    dealid,
    ratings.source,
    (round(100 * sum(rating) / count(*))::BIGINT * 0.01)::DECIMAL(5, 2) AS avgrating,
    count(*) AS rating_count,
    sum(rating)::BIGINT AS rating_sum
FROM ${rating_source_nb_without_avg} AS ratings
JOIN order_header ON orderid = orderid2
WHERE rating IS NOT NULL
GROUP BY ALL
