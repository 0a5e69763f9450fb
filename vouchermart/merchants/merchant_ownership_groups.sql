-- Merchants grouped by reachability over shared chains and accounts.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT merchantid, owner_type, owner_id
    FROM merchant
    JOIN ${listing_owners} ON merchant_key = merchantid::VARCHAR
), links AS (
    SELECT DISTINCT here.merchantid AS here, there.merchantid AS there
    FROM holdings AS here
    JOIN holdings AS there USING (owner_type, owner_id)
), reach(merchantid, reached) AS (
    SELECT merchantid, merchantid FROM merchant
    UNION
    SELECT merchantid, there FROM reach JOIN links ON here = reached
)
SELECT merchantid, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY merchantid
