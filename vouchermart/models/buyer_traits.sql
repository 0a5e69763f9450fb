-- What buyers are clustered by: frequency, spend, use of promotions and recency at the year's end.
SELECT
    customerid,
    count(*) AS order_count,
    coalesce(sum(totalprice * 0.01), 0)::DECIMAL(18, 2) AS spend,
    count(nullif(trim(promocode, ' '), '')) / count(*) AS promo_share,
    (DATE '2024-06-30' - max(order_date))::INTEGER AS recency_days
FROM ${dated_orders}
WHERE ispaid = 't' AND customerid IS NOT NULL AND order_date <= '2024-06-30'
GROUP BY customerid
