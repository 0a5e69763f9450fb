-- Outlet days with each rating that the merchant has on that day.
WITH ratings AS (
    SELECT date_, merchantid, source, avgrating FROM ${rating_source_nb}
    UNION
    SELECT reporting_date, merchantid, source, rating
    FROM ${rating_source_zt}
    JOIN outlets_open_with_deals ON merchant_id = merchantid
)
SELECT DISTINCT
    reporting_date AS date,
    deal_id::VARCHAR AS deal_id,
    merchant_id AS m_id,
    if(outlet_live_status = 'Live Outlet', 1, 0) AS is_live,
    source,
    avgrating::DECIMAL(5, 2) AS avgrating
FROM outlets_open_with_deals
LEFT JOIN ratings ON merchantid = merchant_id AND date_ = reporting_date
