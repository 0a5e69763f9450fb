-- Code values that the refresh doesn't know.
WITH cells(table_name, column_name, code_value, known) AS (
    SELECT 'order_header', 'ispaid', ispaid, ispaid IN ('t', 'f') FROM order_header
    UNION ALL
    SELECT 'order_line', 'status', status::VARCHAR, status BETWEEN 14 AND 17 FROM order_line
    UNION ALL
    SELECT 'payment_transaction', 'transactiontype', transactiontype::VARCHAR,
        transactiontype IN (1, 2)
    FROM payment_transaction
    UNION ALL
    SELECT 'payment_transaction', 'paymentmode', paymentmode::VARCHAR, paymentmode BETWEEN 0 AND 8
    FROM payment_transaction
    UNION ALL
    SELECT 'payment_transaction', 'failurereason', failurereason::VARCHAR,
        failurereason IS NULL OR failurereason IN (1, 2)
    FROM payment_transaction
    UNION ALL
    SELECT 'payment_transaction', 'status', status::VARCHAR, status BETWEEN 21 AND 23
    FROM payment_transaction
    UNION ALL
    SELECT 'ratings_and_reviews', 'source', source, source IN ('INHOUSE', 'ZOMATO', 'TRIPADVISOR')
    FROM ratings_and_reviews
    UNION ALL
    SELECT 'outlets_open_with_deals', 'outlet_live_status', outlet_live_status,
        outlet_live_status = 'Live Outlet'
    FROM outlets_open_with_deals
)
SELECT
    table_name,
    column_name,
    code_value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
FROM cells
GROUP BY table_name, column_name, code_value, known
QUALIFY known IS NOT TRUE
