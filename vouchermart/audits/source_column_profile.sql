-- Size, nulls, different values and repeated rows of every source column.
WITH records AS (
    SELECT 'order_header' AS table_name, to_json(t) AS record FROM order_header AS t
    UNION ALL SELECT 'order_line', to_json(t) FROM order_line AS t
    UNION ALL SELECT 'order_bom', to_json(t) FROM order_bom AS t
    UNION ALL SELECT 'payment_transaction', to_json(t) FROM payment_transaction AS t
    UNION ALL SELECT 'merchant', to_json(t) FROM merchant AS t
    UNION ALL SELECT 'deal_mapping', to_json(t) FROM deal_mapping AS t
    UNION ALL SELECT 'offer', to_json(t) FROM offer AS t
    UNION ALL SELECT 'deal', to_json(t) FROM deal AS t
    UNION ALL SELECT 'ratings_and_reviews', to_json(t) FROM ratings_and_reviews AS t
    UNION ALL SELECT 'outlets_open_with_deals', to_json(t) FROM outlets_open_with_deals AS t
), cells AS (
    SELECT table_name, column_name, record::VARCHAR AS whole_row, record ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
)
SELECT
    table_name,
    column_name,
    count(whole_row) AS row_count,
    count(whole_row) - count(cell) AS null_count,
    if(data_type LIKE 'STRUCT%', NULL, count(DISTINCT cell)) AS distinct_count,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'order_header', 'order_line', 'order_bom', 'payment_transaction', 'merchant', 'deal_mapping',
    'offer', 'deal', 'ratings_and_reviews', 'outlets_open_with_deals'
)
GROUP BY table_name, column_name, data_type
