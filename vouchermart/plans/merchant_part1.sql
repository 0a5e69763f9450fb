-- Published merchants with every deal, chain, account and deal variant that they are listed with.
SELECT DISTINCT
    merchantid::VARCHAR AS merchant_id,
    redemptionaddress.citytown AS city,
    name AS merchantname,
    deal_key AS dealid_j2,
    merchantcid, merchantbaid, cat_id, dealtype, is_raffle
FROM merchant
LEFT JOIN ${deal_links} ON merchant_key = merchantid::VARCHAR
LEFT JOIN ${deal_variants} USING (deal_key)
WHERE ispublished
