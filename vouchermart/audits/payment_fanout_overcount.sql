-- Billing before and after the join with payment outcomes, by order date.
WITH base AS (
    SELECT date_, orderid_, count(*) AS rows_before, coalesce(sum(gb), 0) AS gb_before
    FROM ${transaction_headerlinebom}
    GROUP BY ALL
), joined AS (
    SELECT _orderid, count(*) AS rows_after, coalesce(sum(gb), 0) AS gb_after
    FROM ${transaction_final}
    GROUP BY ALL
)
SELECT
    date_,
    sum(rows_before)::BIGINT AS base_rows,
    sum(coalesce(rows_after, 0))::BIGINT AS final_rows,
    sum(gb_before)::DECIMAL(18, 2) AS base_gb,
    sum(coalesce(gb_after, 0))::DECIMAL(18, 2) AS final_gb,
    count(*) FILTER (_orderid IS NULL) AS dropped_orders,
    sum(if(_orderid IS NULL, gb_before, 0))::DECIMAL(18, 2) AS dropped_gb,
    count(*) FILTER (rows_after > rows_before) AS multiplied_orders,
    sum(if(rows_after > rows_before, gb_after - gb_before, 0))::DECIMAL(18, 2) AS repeated_gb
FROM base
LEFT JOIN joined ON _orderid = orderid_
GROUP BY date_
