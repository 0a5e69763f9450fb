-- Reported pairs that the final merchant table lacks, and why.
SELECT
    merchant_id,
    deal_id,
    CASE
        WHEN merchant_id IS NULL OR deal_id IS NULL THEN 'NULL_KEY'
        WHEN merchant_id NOT IN (SELECT merchantid FROM merchant) THEN 'UNKNOWN_MERCHANT'
        WHEN merchant_id NOT IN (SELECT merchantid FROM merchant WHERE ispublished)
            THEN 'UNPUBLISHED'
        WHEN deal_id::VARCHAR NOT IN (SELECT id FROM deal_mapping WHERE type = 'deal')
            THEN 'UNMAPPED_DEAL'
        ELSE 'NOT_LISTED'
    END AS reason,
    count(DISTINCT reporting_date) AS reported_days,
    count(DISTINCT reporting_date) FILTER (outlet_live_status = 'Live Outlet') AS live_days
FROM outlets_open_with_deals
ANTI JOIN ${merchant_final} AS reached
    ON reached.merchantid = merchant_id::VARCHAR AND reached.dealid = deal_id::VARCHAR
GROUP BY merchant_id, deal_id
