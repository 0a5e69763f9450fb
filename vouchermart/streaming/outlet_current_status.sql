-- The first, last and last live date of each listing, and its status on the last.
SELECT
    merchant_id,
    deal_id,
    min(reporting_date) AS first_date,
    max(reporting_date) AS last_date,
    arg_max(days.is_live, reporting_date) AS is_live,
    max(reporting_date) FILTER (days.is_live = 1) AS last_live_date
FROM ${listing_days} AS days
GROUP BY merchant_id, deal_id
