-- Orders whose header and vouchers disagree.
WITH vouchers AS (
    SELECT orderid, coalesce(max(unitprice), 0) AS price
    FROM order_line
    GROUP BY orderid, orderlineid
), totals AS (
    SELECT orderid, count(*) AS vouchers, sum(price)::BIGINT AS price FROM vouchers GROUP BY orderid
)
SELECT
    orderid,
    CASE
        WHEN header.orderid IS NULL THEN 'NO_HEADER'
        WHEN totals.orderid IS NULL THEN 'NO_LINES'
        WHEN totalprice IS NULL THEN 'NO_TOTAL'
        ELSE 'MISMATCH'
    END AS finding,
    coalesce(vouchers, 0) AS voucher_count,
    (totalprice * 0.01)::DECIMAL(18, 2) AS header_total,
    (price * 0.01)::DECIMAL(18, 2) AS line_total,
    ((totalprice - price) * 0.01)::DECIMAL(18, 2) AS difference
FROM ${dated_orders} AS header
FULL JOIN totals USING (orderid)
WHERE (totalprice = price) IS NOT TRUE
