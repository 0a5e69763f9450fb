-- Sales whose listing had no recent live report.
WITH sales AS (
    SELECT orderid, merchantid, dealid, order_date, count(DISTINCT orderlineid) AS voucher_count
    FROM ${paid_lines}
    WHERE order_date IS NOT NULL AND merchantid IS NOT NULL AND dealid IS NOT NULL
    GROUP BY ALL
)
SELECT
    sales.*,
    reporting_date AS report_date,
    CASE
        WHEN reporting_date IS NULL THEN 'NO_REPORT'
        WHEN is_live = 0 THEN 'NOT_LIVE'
        WHEN order_date - reporting_date > 1 THEN 'STALE'
    END AS finding
FROM sales
ASOF LEFT JOIN ${listing_days}
    ON merchant_id = merchantid AND deal_id = dealid AND order_date >= reporting_date
WHERE finding IS NOT NULL
