-- New, retained, returned and lost merchants of every month.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(reporting_date))::TIMESTAMP,
        max(reporting_date)::TIMESTAMP,
        INTERVAL 1 MONTH
    ))::DATE AS report_month
    FROM outlets_open_with_deals
), histories AS (
    SELECT list(DISTINCT date_trunc('month', reporting_date)::DATE) AS live_in
    FROM outlets_open_with_deals
    WHERE outlet_live_status = 'Live Outlet' AND merchant_id IS NOT NULL
    GROUP BY merchant_id
), states AS (
    SELECT
        report_month,
        list_contains(live_in, report_month) AS is_live,
        list_contains(live_in, (report_month - INTERVAL 1 MONTH)::DATE) AS was_live,
        list_min(live_in) = report_month AS is_new
    FROM months
    LEFT JOIN histories ON list_min(live_in) <= report_month
)
SELECT
    report_month,
    count(*) FILTER (is_live) AS live_merchants,
    count(*) FILTER (is_new) AS new_merchants,
    count(*) FILTER (is_live AND was_live) AS retained_merchants,
    count(*) FILTER (is_live AND NOT was_live AND NOT is_new) AS returned_merchants,
    count(*) FILTER (was_live AND NOT is_live) AS lost_merchants,
    lost_merchants / nullif(count(*) FILTER (was_live), 0) AS churn_rate
FROM states
GROUP BY report_month
