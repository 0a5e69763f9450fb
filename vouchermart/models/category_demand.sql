-- Each category's paid orders on the year's last 28 days, and its daily mean over the 28 before.
WITH demand AS (
    SELECT categoryid AS category, order_date, count(DISTINCT orderid) AS orders
    FROM ${paid_lines}
    JOIN deal ON _id = dealid
    WHERE categoryid IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT
        category,
        coalesce(sum(orders) FILTER (order_date >= '2024-05-06'), 0) / 28 AS baseline_orders,
        DATE '2024-06-03' + unnest(range(28))::INTEGER AS order_date
    FROM demand
    WHERE demand.order_date <= '2024-06-02'
    GROUP BY category
)
SELECT category, order_date AS forecast_date, coalesce(orders, 0) AS actual_orders, baseline_orders
FROM baselines
LEFT JOIN demand USING (category, order_date)
