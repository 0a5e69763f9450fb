-- One row per order, with its local date and month.
SELECT DISTINCT
    *,
    epoch_ms(createdat + 19800000)::DATE AS order_date,
    date_trunc('month', order_date)::DATE AS order_month
FROM order_header
