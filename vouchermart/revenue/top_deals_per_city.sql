-- The ten best-selling deals of each city and month.
WITH sales AS (
    SELECT city, order_month, dealid, count(*) AS line_count, sum(line_gb)::DECIMAL(18, 2) AS gb
    FROM ${paid_lines}
    JOIN (
        SELECT DISTINCT merchantid, redemptionaddress.citytown AS city
        FROM merchant
        WHERE ispublished
    ) USING (merchantid)
    WHERE city IS NOT NULL AND order_month IS NOT NULL AND dealid IS NOT NULL
    GROUP BY ALL
)
SELECT
    city,
    order_month,
    (row_number() OVER (PARTITION BY city, order_month ORDER BY gb DESC, dealid))::INT AS deal_rank,
    dealid,
    line_count,
    gb,
    gb::DOUBLE / nullif(sum(gb) OVER (PARTITION BY city, order_month), 0) AS gb_share
FROM sales
QUALIFY deal_rank <= 10
