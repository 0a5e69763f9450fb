-- Pairs of deals in at least three common paid orders.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY dealid) AS orders
    FROM (SELECT DISTINCT orderid, dealid FROM ${paid_lines} WHERE dealid IS NOT NULL)
)
SELECT
    a.dealid AS deal_a,
    b.dealid AS deal_b,
    count(*) AS both_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) / a.orders AS confidence_a_to_b,
    count(*) / b.orders AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT orderid) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.orderid = b.orderid AND a.dealid < b.dealid
GROUP BY a.dealid, b.dealid, a.orders, b.orders
HAVING both_orders >= 3
