-- Sales by month, city and category, with subtotals.
SELECT
    (3 - grouping(order_month) - grouping(city) - grouping(categoryid))::INT AS detail_level,
    order_month,
    city,
    categoryid AS category,
    count(*) AS line_count,
    count(DISTINCT orderid) AS order_count,
    coalesce(sum(line_gb), 0)::DECIMAL(18, 2) AS gb,
    coalesce(sum(line_gr), 0)::DECIMAL(18, 4) AS gr
FROM ${paid_lines}
LEFT JOIN (
    SELECT DISTINCT merchantid, redemptionaddress.citytown AS city FROM merchant
) USING (merchantid)
LEFT JOIN deal ON _id = dealid
GROUP BY ROLLUP (order_month, city, categoryid)
