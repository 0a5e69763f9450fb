-- The buyers from before the last quarter, and whether they bought in its first 90 days.
SELECT
    customerid,
    count(*) FILTER (order_date < '2024-04-01') AS past_orders,
    max(if(order_date BETWEEN '2024-04-01' AND '2024-06-29', 1, 0)) AS bought_again
FROM ${dated_orders}
WHERE ispaid = 't' AND customerid IS NOT NULL
GROUP BY customerid
HAVING past_orders > 0
