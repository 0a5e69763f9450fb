-- The different ratings of each merchant on the external review sites.
SELECT DISTINCT tomemberid AS merchantid, source, rating
FROM ratings_and_reviews
WHERE source IN ('ZOMATO', 'TRIPADVISOR')
