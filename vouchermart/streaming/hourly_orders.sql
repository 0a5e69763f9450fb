-- Orders and paid value per local date, hour and platform.
SELECT
    order_date,
    hour(epoch_ms(createdat + 19800000))::INT AS order_hour,
    source AS platform,
    count(*) AS order_count,
    count(*) FILTER (ispaid = 't') AS paid_orders,
    coalesce(sum(totalprice * 0.01) FILTER (ispaid = 't'), 0)::DECIMAL(18, 2) AS paid_value
FROM ${dated_orders}
WHERE createdat IS NOT NULL
GROUP BY ALL
