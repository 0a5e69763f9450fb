-- The combinations of deal type and raffle flag among the units of each deal.
SELECT DISTINCT
    _id::VARCHAR AS deal_key,
    categoryid AS cat_id,
    if(contract.contracttype = 'PAL', 'POSTPAID', 'PREPAID') AS dealtype,
    if(selling.otype = 'RAF', 1, 0) AS is_raffle
FROM (SELECT * FROM offer JOIN deal USING (_id)),
    unnest(if(len(offers.units) > 0, offers.units, [NULL])) AS offer_units(selling),
    unnest(if(len(units) > 0, units, [NULL])) AS deal_units(contract)
