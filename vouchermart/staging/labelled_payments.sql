-- The reported cash and credit attempts, with the labels of their codes.
SELECT *
FROM payment_transaction
LEFT JOIN (
    VALUES (0, 'Credits'), (1, 'PayU'), (2, 'PayTM'), (3, 'MobiKwik'), (4, 'Citrus'), (5, 'Citrus'),
        (6, 'FreeCharge'), (7, 'Airtel Money'), (8, 'PayTM Gateway')
) AS gateways(paymentmode, payment_gateway) USING (paymentmode)
LEFT JOIN (
    VALUES (1, 'timeout'), (2, 'failed/cancelled at Payment gateway')
) AS reasons(failurereason, failure_reason) USING (failurereason)
LEFT JOIN (
    VALUES (22, 'Failed'), (23, 'Successful transaction')
) AS statuses(status, transaction_status) USING (status)
WHERE transactiontype IN (1, 2) AND paymentflag = 2 AND status <> 21
