-- Voucher billing by each combination of the order's cash and credit outcomes.
SELECT DISTINCT
    billing.* RENAME (orderid_ AS _orderid),
    cash_payment,
    credit_payment,
    if('Failed' IN (cash.transaction_status, credit.transaction_status), 'FAILED', 'SUCCESSFUL')
        AS transaction_status_,
    cash.payment_gateway AS payment_gateway_,
    cash.failure_reason AS failure_reason_
FROM ${transaction_headerlinebom} AS billing
LEFT JOIN ${transaction_cash} AS cash ON cash.orderid = billing.orderid_
LEFT JOIN ${transaction_credit} AS credit ON credit.orderid = billing.orderid_
WHERE coalesce(cash_payment, credit_payment) = 1
