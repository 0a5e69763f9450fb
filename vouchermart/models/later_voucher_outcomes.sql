-- Whether it was refunded, for each redeemed or refunded voucher paid in the last quarter.
SELECT orderid, orderlineid, max(if(status = 16, 1, 0)) AS refunded
FROM ${paid_lines}
WHERE status IN (15, 16) AND order_date >= '2024-04-01'
GROUP BY ALL
