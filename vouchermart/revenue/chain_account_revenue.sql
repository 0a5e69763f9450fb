-- Monthly sales per chain and business account, each line once per owner.
SELECT
    owner_type,
    owner_id,
    order_month,
    count(DISTINCT merchantid) AS merchant_count,
    count(*) AS line_count,
    sum(line_gb)::DECIMAL(18, 2) AS gb,
    sum(line_gr)::DECIMAL(18, 4) AS gr
FROM ${paid_lines}
JOIN ${listing_owners} ON deal_key = dealid::VARCHAR AND merchant_key = merchantid::VARCHAR
GROUP BY ALL
