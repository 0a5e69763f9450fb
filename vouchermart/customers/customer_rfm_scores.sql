-- Recency, frequency and spend quintiles at the end of the business year.
WITH buyers AS (
    SELECT
        customerid,
        (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(*) AS order_count,
        coalesce(sum(payable * 0.01), 0)::DECIMAL(18, 2) AS spend
    FROM ${dated_orders}
    WHERE ispaid = 't' AND customerid IS NOT NULL AND order_date <= DATE '2024-06-30'
    GROUP BY customerid
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
