-- Paid vouchers still open at the end of the business year.
WITH open_vouchers AS (
    SELECT order_date, max(merchantid) AS merchantid, max(unitprice) AS price
    FROM ${paid_lines}
    WHERE order_date <= DATE '2024-06-30'
    GROUP BY orderid, orderlineid, order_date
    HAVING count(*) FILTER (status = 14) > 0 AND count(*) FILTER (status IN (15, 16, 17)) = 0
)
SELECT
    merchantid,
    CASE
        WHEN DATE '2024-06-30' - order_date > 180 THEN '181+'
        WHEN DATE '2024-06-30' - order_date > 90 THEN '91-180'
        WHEN DATE '2024-06-30' - order_date > 30 THEN '31-90'
        ELSE '0-30'
    END AS age_band,
    count(*) AS voucher_count,
    coalesce(sum(price * 0.01), 0)::DECIMAL(18, 2) AS open_value,
    min(order_date) AS oldest_date
FROM open_vouchers
GROUP BY ALL
