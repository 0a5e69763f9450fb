-- In-house ratings classed by the purchase behind them.
WITH claims AS (
    SELECT
        claim.merchantid,
        rating,
        CASE
            WHEN orderid2 IS NULL OR claim.dealid IS NULL THEN 'unlinked'
            WHEN count(sold.orderid) = 0 THEN 'unmatched'
            WHEN count(*) FILTER (sold.status = 15) > 0 THEN 'verified'
            ELSE 'unredeemed'
        END AS class
    FROM ${rating_source_nb_without_avg} AS claim
    LEFT JOIN order_line AS sold
        ON sold.orderid = orderid2
        AND sold.dealid = claim.dealid
        AND sold.merchantid = claim.merchantid
    WHERE claim.merchantid IS NOT NULL AND rating IS NOT NULL
    GROUP BY claim.merchantid, orderid2, claim.dealid, rating
)
SELECT
    merchantid,
    count(*) AS claim_count,
    count(*) FILTER (class = 'unlinked') AS unlinked,
    count(*) FILTER (class = 'unmatched') AS unmatched,
    count(*) FILTER (class = 'verified') AS verified,
    count(*) FILTER (class = 'unredeemed') AS unredeemed,
    avg(rating) AS claimed_rating,
    avg(rating) FILTER (class = 'verified') AS verified_rating
FROM claims
GROUP BY merchantid
