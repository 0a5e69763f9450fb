-- The status record of an undisturbed refresh.
SELECT job, table_name, DATE '2024-06-30' AS run_date, 'LOADED' AS status, row_count
FROM (
    SELECT 'transaction', 'transaction_headerline', count(*) FROM ${transaction_headerline}
    UNION ALL
    SELECT 'transaction', 'transaction_headerlinebom', count(*) FROM ${transaction_headerlinebom}
    UNION ALL
    SELECT 'transaction', 'transaction_credit', count(*) FROM ${transaction_credit}
    UNION ALL
    SELECT 'transaction', 'transaction_cash', count(*) FROM ${transaction_cash}
    UNION ALL
    SELECT 'transaction', 'transaction_final', count(*) FROM ${transaction_final}
    UNION ALL
    SELECT 'merchant', 'merchant_part1', count(*) FROM ${merchant_part1}
    UNION ALL
    SELECT 'merchant', 'rating_source_zt', count(*) FROM ${rating_source_zt}
    UNION ALL
    SELECT 'merchant', 'rating_source_nb_without_avg', count(*) FROM ${rating_source_nb_without_avg}
    UNION ALL
    SELECT 'merchant', 'rating_source_nb', count(*) FROM ${rating_source_nb}
    UNION ALL
    SELECT 'merchant', 'merchant_part2', count(*) FROM ${merchant_part2}
    UNION ALL
    SELECT 'merchant', 'merchant_final', count(*) FROM ${merchant_final}
) AS sizes(job, table_name, row_count)
