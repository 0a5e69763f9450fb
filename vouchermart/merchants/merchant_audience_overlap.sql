-- Pairs of merchants with ten buyers or more that share a fifth of their joint audience.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY merchantid) AS buyers
    FROM (
        SELECT DISTINCT merchantid, customerid
        FROM ${paid_lines}
        WHERE merchantid IS NOT NULL AND customerid IS NOT NULL
    )
    QUALIFY buyers >= 10
)
SELECT
    a.merchantid AS merchant_a,
    b.merchantid AS merchant_b,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS overlap
FROM audiences AS a
JOIN audiences AS b ON a.customerid = b.customerid AND a.merchantid < b.merchantid
GROUP BY a.merchantid, b.merchantid, a.buyers, b.buyers
HAVING 5 * count(*) >= a.buyers + b.buyers - count(*)
