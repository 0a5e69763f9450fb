-- The different outcomes of each order's cash payments.
SELECT DISTINCT orderid, 1 AS cash_payment, payment_gateway, failure_reason, transaction_status
FROM ${labelled_payments}
WHERE transactiontype = 2
