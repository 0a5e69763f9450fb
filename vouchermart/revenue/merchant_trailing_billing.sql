-- Each merchant's billing per selling day and over the weeks before it.
WITH days AS (
    SELECT merchantid, order_date, sum(line_gb) AS billed FROM ${paid_lines} GROUP BY ALL
), lagged AS (
    SELECT
        merchantid, today.order_date, today.order_date - earlier.order_date AS ago, earlier.billed
    FROM days AS today
    JOIN days AS earlier USING (merchantid)
    WHERE today.order_date - earlier.order_date BETWEEN 0 AND 55
)
SELECT
    merchantid,
    order_date,
    sum(if(ago = 0, billed, 0))::DECIMAL(18, 2) AS gb,
    sum(if(ago < 7, billed, 0))::DECIMAL(18, 2) AS gb_7d,
    sum(if(ago < 28, billed, 0))::DECIMAL(18, 2) AS gb_28d,
    sum(if(ago >= 28, billed, 0))::DECIMAL(18, 2) AS gb_prior_28d,
    gb_28d::DOUBLE / nullif(gb_prior_28d, 0) AS growth
FROM lagged
GROUP BY merchantid, order_date
