-- The chains and business accounts that each merchant is listed with for each deal.
SELECT deal_key, merchant_key, 'CHAIN' AS owner_type, merchantcid AS owner_id
FROM ${deal_links}
WHERE merchantcid IS NOT NULL
UNION
SELECT deal_key, merchant_key, 'ACCOUNT', merchantbaid
FROM ${deal_links}
WHERE merchantbaid IS NOT NULL
