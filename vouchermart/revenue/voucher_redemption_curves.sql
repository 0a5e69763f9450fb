-- Per category and age, the vouchers at risk and ending, and the shares that follow from them.
WITH vouchers AS (
    SELECT orderlineid, categoryid AS category, order_date
    FROM ${current_vouchers}
    JOIN ${dated_orders} USING (orderid)
    LEFT JOIN deal ON _id = dealid
    WHERE ispaid = 't' AND order_date <= '2024-06-30'
), endings AS (
    SELECT *, DATE '1970-01-01' + floor((changedat + 19800000) / 86400000)::INT AS day
    FROM voucher_event
    WHERE status IN (15, 16, 17)
), lives AS (
    SELECT category, status, (coalesce(day, DATE '2024-06-30') - order_date)::INT AS age_days
    FROM vouchers
    LEFT JOIN endings
        ON endings.orderlineid = vouchers.orderlineid AND day BETWEEN order_date AND '2024-06-30'
    QUALIFY
        row_number() OVER (PARTITION BY vouchers.orderlineid ORDER BY changedat, status DESC) = 1
), ages AS (
    SELECT
        category,
        age_days,
        (sum(count(*)) OVER (PARTITION BY category ORDER BY age_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (status = 15) AS redeemed,
        count(*) FILTER (status > 15) AS reversed
    FROM lives
    GROUP BY category, age_days
), survival AS (
    SELECT
        *,
        product(1 - (redeemed + reversed) / at_risk) OVER by_age AS open_share,
        product(1 - (redeemed + reversed) / at_risk)
            OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_before
    FROM ages
    WHERE redeemed + reversed > 0
    WINDOW by_age AS (PARTITION BY category ORDER BY age_days)
)
SELECT
    * EXCLUDE (open_before),
    sum(redeemed / at_risk * coalesce(open_before, 1)) OVER so_far AS redeemed_share,
    sum(reversed / at_risk * coalesce(open_before, 1)) OVER so_far AS reversed_share
FROM survival
WINDOW so_far AS (PARTITION BY category ORDER BY age_days)
