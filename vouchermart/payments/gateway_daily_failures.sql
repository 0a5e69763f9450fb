-- Daily failures of each gateway against the 28 days before.
WITH days AS (
    SELECT
        order_date,
        payment_gateway,
        count(*) AS attempts,
        count(*) FILTER (status = 22) AS failures,
        count(*) FILTER (status = 22 AND failurereason = 1) AS timeouts
    FROM ${labelled_payments}
    JOIN ${dated_orders} USING (orderid)
    WHERE transactiontype = 2 AND status IN (22, 23) AND createdat IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, sum(past.attempts) AS past_attempts, sum(past.failures) AS past_failures
    FROM days AS today
    LEFT JOIN days AS past
        ON past.payment_gateway IS NOT DISTINCT FROM today.payment_gateway
        AND today.order_date - past.order_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    order_date, payment_gateway, attempts, failures, timeouts,
    failures / attempts AS failure_rate,
    past_failures / past_attempts AS baseline_rate,
    (failures >= 5 AND failures * past_attempts >= 2 * past_failures * attempts) IS TRUE AS is_alert
FROM compared
