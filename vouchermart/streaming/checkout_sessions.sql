-- Each customer's runs of orders at most half an hour apart.
WITH gaps AS (
    SELECT *, createdat - lag(createdat) OVER (PARTITION BY customerid ORDER BY createdat) AS gap
    FROM ${dated_orders}
    WHERE customerid IS NOT NULL AND createdat IS NOT NULL
), numbered AS (
    SELECT
        *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY customerid ORDER BY createdat) AS run
    FROM gaps
)
SELECT
    customerid,
    min(createdat) AS start_ms,
    max(createdat) AS end_ms,
    count(*) AS order_count,
    count(*) FILTER (ispaid = 't') AS paid_orders,
    coalesce(sum(totalprice * 0.01) FILTER (ispaid = 't'), 0)::DECIMAL(18, 2) AS paid_value,
    paid_orders = 0 AS is_abandoned
FROM numbered
GROUP BY customerid, run
