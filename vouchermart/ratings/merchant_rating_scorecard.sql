-- Star distribution and averages per merchant and review source.
WITH reviews AS (
    SELECT tomemberid, source, rating, avg(rating) OVER (PARTITION BY source) AS source_mean
    FROM ratings_and_reviews
    WHERE tomemberid IS NOT NULL
        AND rating BETWEEN 1 AND 5
        AND source IN ('INHOUSE', 'ZOMATO', 'TRIPADVISOR')
)
SELECT
    tomemberid AS merchantid,
    source,
    count(*) AS review_count,
    count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5,
    (round(100 * sum(rating) / count(*))::BIGINT * 0.01)::DECIMAL(5, 2) AS avgrating,
    median(rating) AS median_rating,
    (sum(rating) + 5 * any_value(source_mean)) / (count(*) + 5) AS smoothed_rating
FROM reviews
GROUP BY tomemberid, source
