-- Retention and spend by month of first purchase.
WITH bought AS (
    SELECT
        customerid,
        totalprice,
        first_value(order_month) OVER history AS cohort_month,
        first_value(coalesce(trim(promocode, ' '), '') <> '') OVER history AS won_by_promo,
        date_diff('month', cohort_month, order_month)::INT AS months_since
    FROM ${dated_orders}
    WHERE ispaid = 't' AND customerid IS NOT NULL AND createdat IS NOT NULL
    WINDOW history AS (PARTITION BY customerid ORDER BY createdat, orderid)
), sizes AS (
    SELECT cohort_month, won_by_promo, count(DISTINCT customerid) AS cohort_size
    FROM bought
    GROUP BY ALL
), activity AS (
    SELECT
        cohort_month, won_by_promo, months_since,
        count(DISTINCT customerid) AS active_buyers,
        coalesce(sum(totalprice * 0.01), 0)::DECIMAL(18, 2) AS order_value
    FROM bought
    GROUP BY ALL
)
SELECT
    cohort_month, won_by_promo, months_since, cohort_size, active_buyers,
    active_buyers / cohort_size AS retention,
    order_value,
    (
        sum(order_value) OVER (PARTITION BY cohort_month, won_by_promo ORDER BY months_since)
    )::DECIMAL(18, 2) AS cumulative_value
FROM activity
JOIN sizes USING (cohort_month, won_by_promo)
