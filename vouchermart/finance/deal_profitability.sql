-- The voucher ledger summed by deal.
SELECT *, net_revenue / nullif(kept_gb, 0) AS net_margin
FROM (
    SELECT
        dealid,
        count(*) AS voucher_count,
        count(*) FILTER (order_status IN ('Refunded', 'Cancelled')) AS reversed_vouchers,
        count(*) FILTER (net_revenue < 0) AS loss_vouchers,
        sum(if(order_status IN ('Refunded', 'Cancelled'), 0, gb))::DECIMAL(18, 2) AS kept_gb,
        sum(net_revenue)::DECIMAL(18, 4) AS net_revenue
    FROM ${voucher_ledger}
    GROUP BY dealid
)
