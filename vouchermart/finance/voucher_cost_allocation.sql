-- Each order's promotion and merchant cashback, split by largest remainders.
WITH priced AS (
    SELECT orderid, orderlineid, greatest(max(unitprice), 0)::HUGEINT AS price
    FROM order_line
    GROUP BY orderid, orderlineid
), weighed AS (
    SELECT *, if(max(price) OVER (PARTITION BY orderid) = 0, 1, price) AS weight FROM priced
), costs AS (
    SELECT orderid, 'promotion' AS cost, coalesce(totalprice - payable, 0) AS amount
    FROM ${dated_orders}
    UNION ALL
    SELECT orderid, 'cashback', coalesce(sum(cashbackamount), 0)
    FROM ${dated_orders}
    LEFT JOIN order_bom USING (orderid)
    GROUP BY orderid
), divided AS (
    SELECT
        *,
        abs(amount) * weight // sum(weight) OVER split AS whole,
        abs(amount) * weight % sum(weight) OVER split AS rest
    FROM weighed
    JOIN costs USING (orderid)
    WINDOW split AS (PARTITION BY orderid, cost)
), shares AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY orderid, cost ORDER BY rest DESC, orderlineid) AS place,
        abs(amount) - sum(whole) OVER (PARTITION BY orderid, cost) AS left_over,
        (sign(amount) * (whole + if(place <= left_over, 1, 0)))::BIGINT * 0.01 AS share
    FROM divided
)
SELECT
    orderid,
    orderlineid,
    (sum(share) FILTER (cost = 'promotion'))::DECIMAL(18, 2) AS promo_share,
    (sum(share) FILTER (cost = 'cashback'))::DECIMAL(18, 2) AS merchant_cashback_share
FROM shares
GROUP BY orderid, orderlineid
