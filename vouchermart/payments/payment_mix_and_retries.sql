-- Clean, recovered and lost orders by month, platform and tender.
WITH tenders AS (
    SELECT orderid, transactiontype, count(*) AS tries, count(*) FILTER (status = 22) AS failures
    FROM ${labelled_payments}
    WHERE status IN (22, 23)
    GROUP BY ALL
), results AS (
    SELECT
        orderid,
        sum(tries) AS attempts,
        ['CREDIT', 'CASH', 'BOTH'][sum(transactiontype)::INT] AS mix,
        CASE
            WHEN sum(failures) = 0 THEN 'clean'
            WHEN bool_or(failures = tries) THEN 'lost'
            ELSE 'recovered'
        END AS result
    FROM tenders
    GROUP BY orderid
)
SELECT
    order_month,
    source AS platform,
    coalesce(mix, 'NONE') AS tender,
    count(*) AS order_count,
    coalesce(sum(attempts), 0)::BIGINT AS attempt_count,
    count(*) FILTER (result = 'clean') AS clean_orders,
    count(*) FILTER (result = 'recovered') AS recovered_orders,
    count(*) FILTER (result = 'lost') AS lost_orders,
    coalesce(sum(payable * 0.01) FILTER (result = 'lost'), 0)::DECIMAL(18, 2) AS lost_value
FROM ${dated_orders}
LEFT JOIN results USING (orderid)
GROUP BY ALL
