-- Runs of consecutive reported days with the same live status.
WITH marked AS (
    SELECT
        *,
        (lag(reporting_date) OVER days = reporting_date - 1 AND lag(is_live) OVER days = is_live)
            IS NOT TRUE AS starts_run
    FROM ${listing_days}
    WINDOW days AS (PARTITION BY merchant_id, deal_id ORDER BY reporting_date)
), runs AS (
    SELECT
        *,
        max(if(starts_run, reporting_date, NULL))
            OVER (PARTITION BY merchant_id, deal_id ORDER BY reporting_date) AS valid_from
    FROM marked
)
SELECT
    merchant_id,
    deal_id,
    valid_from,
    max(reporting_date) AS valid_to,
    is_live,
    count(*)::INT AS day_count,
    max(reporting_date) = (SELECT max(reporting_date) FROM marked) AS is_current
FROM runs
GROUP BY merchant_id, deal_id, valid_from, is_live
