-- Voucher statuses by month and class of deal.
WITH classes AS (
    SELECT
        deal_key,
        if(bool_or(dealtype = 'POSTPAID'), 'POSTPAID', 'PREPAID') AS dealtype,
        max(is_raffle) AS is_raffle
    FROM ${deal_variants}
    GROUP BY deal_key
)
SELECT
    order_month,
    dealtype,
    is_raffle,
    count(*) AS line_count,
    count(*) FILTER (status = 14) AS accepted,
    count(*) FILTER (status = 15) AS redeemed,
    count(*) FILTER (status = 16) AS refunded,
    count(*) FILTER (status = 17) AS cancelled,
    line_count - accepted - redeemed - refunded - cancelled AS other_status,
    redeemed / line_count AS redemption_rate,
    refunded / line_count AS refund_rate
FROM ${paid_lines}
LEFT JOIN classes ON deal_key = dealid::VARCHAR
GROUP BY order_month, dealtype, is_raffle
