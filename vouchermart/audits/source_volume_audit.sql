-- Rows per dated source and day, against the median of the last four deliveries on that weekday.
WITH dated AS (
    SELECT table_name, order_date AS activity_date
    FROM (
        SELECT 'order_header' AS table_name, orderid FROM order_header
        UNION ALL SELECT 'order_line', orderid FROM order_line
        UNION ALL SELECT 'order_bom', orderid FROM order_bom
        UNION ALL SELECT 'payment_transaction', orderid FROM payment_transaction
    )
    JOIN ${dated_orders} USING (orderid)
    WHERE order_date IS NOT NULL
    UNION ALL SELECT 'outlets_open_with_deals', reporting_date FROM outlets_open_with_deals
), counted AS (
    SELECT table_name, activity_date, count(*) AS row_count FROM dated GROUP BY ALL
), expected AS (
    -- A weekday is expected once the feed has delivered on it two weeks running.
    SELECT DISTINCT
        table_name,
        activity_date + unnest(range(7, DATE '2024-06-30' - activity_date + 1, 7))::INT
            AS activity_date
    FROM counted
    WHERE (table_name, activity_date - 7) IN (SELECT (table_name, activity_date) FROM counted)
), days AS (
    FROM expected UNION SELECT table_name, activity_date FROM counted
), history AS (
    SELECT
        days.*,
        list(earlier.activity_date) AS earlier_dates,
        list_median(list(earlier.row_count ORDER BY earlier.activity_date DESC)[:4]) AS usual_rows
    FROM days
    JOIN counted AS earlier
        ON earlier.table_name = days.table_name
        AND earlier.activity_date < days.activity_date
        AND dayofweek(earlier.activity_date) = dayofweek(days.activity_date)
    GROUP BY days.table_name, days.activity_date
), judged AS (
    SELECT
        table_name,
        activity_date,
        coalesce(row_count, 0) AS row_count,
        usual_rows,
        CASE
            WHEN coalesce(usual_rows, 0) < 20 THEN NULL
            WHEN row_count IS NULL THEN 'MISSING'
            WHEN 3 * row_count < usual_rows THEN 'LOW'
            WHEN row_count > 3 * usual_rows THEN 'HIGH'
        END AS finding
    FROM days
    LEFT JOIN counted USING (table_name, activity_date)
    LEFT JOIN (
        FROM history WHERE list_has_any(earlier_dates, [day + 7 FOR day IN earlier_dates])
    ) USING (table_name, activity_date)
    WHERE row_count > 0 OR usual_rows >= 20
), short_of_headers AS (
    SELECT activity_date FROM judged WHERE table_name = 'order_header' AND finding != 'HIGH'
)
SELECT * REPLACE (
    CASE
        WHEN table_name IN ('order_header', 'outlets_open_with_deals') THEN finding
        WHEN finding = 'HIGH' OR activity_date NOT IN (FROM short_of_headers) THEN finding
    END AS finding
)
FROM judged
