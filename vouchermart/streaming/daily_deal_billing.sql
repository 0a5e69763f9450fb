-- Billing of paid lines and revenue of all lines per order date, merchant and deal.
SELECT
    order_date,
    merchantid,
    dealid,
    count(*) AS line_count,
    coalesce(sum(unitprice * 0.01) FILTER (ispaid = 't'), 0)::DECIMAL(18, 2) AS gb,
    sum(coalesce(flatcommission * 0.01, marginpercentage * unitprice * 0.0001, 0))::DECIMAL(18, 4)
        AS gr
FROM (SELECT DISTINCT * FROM order_line)
JOIN ${dated_orders} USING (orderid)
GROUP BY ALL
