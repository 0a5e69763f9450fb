-- The different outcomes of each order's credit payments.
SELECT DISTINCT orderid, 1 AS credit_payment, payment_gateway, failure_reason, transaction_status
FROM ${labelled_payments}
WHERE transactiontype = 1
