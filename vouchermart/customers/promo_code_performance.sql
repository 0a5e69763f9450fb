-- Use and effect of each promotion code.
WITH first_purchases AS (
    SELECT orderid AS first_order
    FROM order_header
    WHERE ispaid = 't' AND customerid IS NOT NULL AND createdat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY createdat, orderid) = 1
)
SELECT
    upper(trim(promocode, ' ')) AS promo_code,
    count(*) AS order_count,
    count(*) FILTER (ispaid = 't') AS paid_orders,
    count(DISTINCT customerid) FILTER (ispaid = 't') AS buyer_count,
    count(first_order) AS new_buyers,
    coalesce(sum(totalprice * 0.01) FILTER (ispaid = 't'), 0)::DECIMAL(18, 2) AS order_value,
    coalesce(sum((totalprice - payable) * 0.01) FILTER (ispaid = 't'), 0)::DECIMAL(18, 2)
        AS discount,
    min(order_date) FILTER (ispaid = 't') AS first_date,
    max(order_date) FILTER (ispaid = 't') AS last_date
FROM ${dated_orders}
LEFT JOIN first_purchases ON first_order = orderid
WHERE promo_code <> ''
GROUP BY promo_code
