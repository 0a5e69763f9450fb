-- Sales and their costs per order date and platform.
WITH paid AS (
    SELECT * FROM ${dated_orders} WHERE ispaid = 't'
), entries AS (
    SELECT order_date, source, orderid, customerid, (totalprice - payable) * 0.01 AS promotion
    FROM paid
    UNION ALL BY NAME
    SELECT order_date, source, line_gb, line_gr, cashbackamount * 0.01 AS own_cashback
    FROM ${paid_lines}
    UNION ALL BY NAME
    SELECT order_date, source, cashbackamount * 0.01 AS funded_cashback
    FROM paid JOIN order_bom USING (orderid)
)
SELECT
    order_date,
    source AS platform,
    count(orderid) AS order_count,
    count(DISTINCT customerid) AS buyer_count,
    count(line_gb) AS line_count,
    coalesce(sum(line_gb), 0)::DECIMAL(18, 2) AS gb,
    coalesce(sum(line_gr), 0)::DECIMAL(18, 4) AS gr,
    coalesce(sum(own_cashback), 0)::DECIMAL(18, 2) AS nb_cashback,
    coalesce(sum(promotion), 0)::DECIMAL(18, 2) AS promo_amount,
    coalesce(sum(funded_cashback), 0)::DECIMAL(18, 2) AS merchant_cashback,
    (gr - promo_amount - nb_cashback)::DECIMAL(18, 4) AS net_revenue
FROM entries
GROUP BY order_date, source
