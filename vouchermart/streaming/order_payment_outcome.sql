-- One payment outcome per order that has a header and a reported payment.
SELECT
    orderid,
    customerid AS user_id,
    order_date AS date_,
    (payable * 0.01)::DECIMAL(18, 2) AS payable_amount,
    if(bool_or(transactiontype = 2), 1, NULL) AS cash_payment,
    if(bool_or(transactiontype = 1), 1, NULL) AS credit_payment,
    if(bool_or(status = 22), 'FAILED', 'SUCCESSFUL') AS transaction_status_,
    bool_or(status = 23) AS has_success
FROM ${dated_orders}
JOIN ${labelled_payments} USING (orderid)
GROUP BY ALL
