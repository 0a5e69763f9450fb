-- Orders whose paid flag and payments disagree.
WITH counted AS (
    SELECT
        orderid, order_date, payable,
        ispaid IS NOT DISTINCT FROM 't' AS paid,
        count(status) AS payment_count,
        count(*) FILTER (status = 23) AS success_count,
        count(*) FILTER (status = 22) AS failure_count
    FROM ${dated_orders}
    LEFT JOIN ${labelled_payments} USING (orderid)
    GROUP BY ALL
)
SELECT
    orderid,
    CASE
        WHEN NOT paid THEN 'UNPAID_WITH_SUCCESS'
        WHEN payment_count = 0 THEN 'PAID_NO_PAYMENT'
        ELSE 'PAID_NO_SUCCESS'
    END AS finding,
    order_date,
    (payable * 0.01)::DECIMAL(18, 2) AS payable_amount,
    payment_count, success_count, failure_count
FROM counted
WHERE paid <> (success_count > 0)
