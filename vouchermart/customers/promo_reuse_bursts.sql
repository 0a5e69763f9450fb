-- Paid orders that are at least the third use of a code by a customer within 24 hours.
WITH uses AS (
    SELECT *, upper(trim(promocode, ' ')) AS promo_code
    FROM ${dated_orders}
    WHERE ispaid = 't' AND promo_code <> ''
)
SELECT
    this.orderid,
    customerid,
    promo_code,
    this.createdat,
    count(*) AS uses_24h,
    coalesce(sum((other.totalprice - other.payable) * 0.01), 0)::DECIMAL(18, 2) AS discount_24h
FROM uses AS this
JOIN uses AS other USING (customerid, promo_code)
WHERE this.createdat - other.createdat BETWEEN 0 AND 86399999
GROUP BY ALL
HAVING uses_24h >= 3
