-- Every merchant, chain and business account that one mapping of a deal lists together.
SELECT DISTINCT
    m.id AS deal_key,
    outlet.id AS merchant_key,
    brand.id AS merchantcid,
    account.id AS merchantbaid
FROM deal_mapping AS m,
    unnest(mappings.merchant) AS outlets(outlet),
    unnest(if(len(mappings.chain) > 0, mappings.chain, [NULL])) AS brands(brand),
    unnest(if(len(mappings.businessaccount) > 0, mappings.businessaccount, [NULL]))
        AS accounts(account)
WHERE m.type = 'deal' AND outlet.id IS NOT NULL
