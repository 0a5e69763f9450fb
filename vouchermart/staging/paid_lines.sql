-- The different lines of paid orders, with billing and revenue in major units, 0 where unknown.
SELECT
    *,
    coalesce(unitprice * 0.01, 0) AS line_gb,
    coalesce(flatcommission * 0.01, marginpercentage * unitprice * 0.0001, 0) AS line_gr
FROM (SELECT DISTINCT * FROM order_line)
JOIN ${dated_orders} USING (orderid)
WHERE ispaid = 't'
