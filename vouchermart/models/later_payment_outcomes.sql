-- Whether any cash attempt failed, for each order of the last quarter and gateway that it tried.
SELECT orderid, paymentmode, max(if(status = 22, 1, 0)) AS failed
FROM payment_transaction
JOIN ${dated_orders} USING (orderid)
WHERE transactiontype = 2 AND paymentflag = 2 AND status IN (22, 23) AND paymentmode IS NOT NULL
    AND order_date >= '2024-04-01'
GROUP BY ALL
