-- Each unpaid order with the customer's first paid order in the following 24 hours.
SELECT
    unpaid.orderid,
    unpaid.customerid,
    paid.orderid AS recovered_by,
    paid.createdat - unpaid.createdat AS delay_ms,
    (paid.totalprice * 0.01)::DECIMAL(18, 2) AS recovered_value
FROM order_header AS unpaid
LEFT JOIN (SELECT * FROM order_header WHERE ispaid = 't') AS paid
    ON paid.customerid = unpaid.customerid
    AND paid.createdat > unpaid.createdat
    AND paid.createdat <= unpaid.createdat + 86400000
WHERE unpaid.ispaid = 'f' AND unpaid.customerid IS NOT NULL AND unpaid.createdat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unpaid.orderid ORDER BY paid.createdat, paid.orderid) = 1
