-- The current version of each voucher of a paid order, with its share of the order's costs.
WITH vouchers AS (
    FROM ${paid_lines}
    QUALIFY row_number() OVER (
        PARTITION BY orderid, orderlineid
        ORDER BY
            if(status BETWEEN 14 AND 17, status, 0) DESC, status DESC, unitprice DESC,
            flatcommission DESC, marginpercentage DESC, merchantid DESC, dealid DESC,
            cashbackamount DESC
    ) = 1
), claims AS (
    SELECT
        orderid,
        orderlineid,
        if(max(unitprice) OVER (PARTITION BY orderid) > 0, greatest(unitprice, 0), 1) AS weight,
        coalesce(totalprice - payable, 0) AS promotion,
        (SELECT sum(cashbackamount) FROM order_bom WHERE orderid = vouchers.orderid) AS cashback
    FROM vouchers
), parts AS (
    SELECT
        *,
        abs(amount) * weight // sum(weight) OVER (PARTITION BY orderid, kind) AS whole,
        abs(amount) * weight % sum(weight) OVER (PARTITION BY orderid, kind) AS rest
    FROM (
        SELECT *, 'promotion' AS kind, promotion AS amount FROM claims
        UNION ALL SELECT *, 'cashback', coalesce(cashback, 0) FROM claims
    )
), shares AS (
    SELECT
        orderid,
        orderlineid,
        kind,
        0.01 * sign(amount) * (whole + if(
            row_number() OVER (PARTITION BY orderid, kind ORDER BY rest DESC, orderlineid)
                <= abs(amount) - sum(whole) OVER (PARTITION BY orderid, kind),
            1,
            0
        ))::BIGINT AS portion
    FROM parts
)
SELECT
    order_date, orderid, orderlineid, merchantid, dealid,
    MAP {14: 'Accepted', 15: 'Redeemed', 16: 'Refunded', 17: 'Cancelled'}[status] AS order_status,
    line_gb::DECIMAL(18, 2) AS gb,
    line_gr::DECIMAL(18, 4) AS gr,
    promotion.portion::DECIMAL(18, 2) AS promo_share,
    coalesce(cashbackamount * 0.01, 0)::DECIMAL(18, 2) AS own_cashback,
    cashback.portion::DECIMAL(18, 2) AS merchant_cashback_share,
    if(status IN (16, 17), 0, gr - promo_share - own_cashback)::DECIMAL(18, 4) AS net_revenue
FROM vouchers
JOIN (FROM shares WHERE kind = 'promotion') AS promotion USING (orderid, orderlineid)
JOIN (FROM shares WHERE kind = 'cashback') AS cashback USING (orderid, orderlineid)
