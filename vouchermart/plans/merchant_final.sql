-- The deal catalog on every rated outlet day.
SELECT
    date, merchant_id AS merchantid, merchantname, city AS merchant_city,
    merchantcid AS merchant_chainid, merchantbaid AS merchant_baid, is_live, deal_id AS dealid,
    cat_id AS deal_categoryid, dealtype, is_raffle, avgrating, source
FROM ${merchant_part2}
JOIN ${merchant_part1} ON merchant_id = m_id::VARCHAR AND dealid_j2 = deal_id
