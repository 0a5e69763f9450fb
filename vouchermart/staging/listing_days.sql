-- One row per merchant, deal and reporting date, live if any of its reports says so.
SELECT
    merchant_id, deal_id, reporting_date,
    max(if(outlet_live_status = 'Live Outlet', 1, 0)) AS is_live
FROM outlets_open_with_deals
WHERE merchant_id IS NOT NULL AND deal_id IS NOT NULL
GROUP BY ALL
