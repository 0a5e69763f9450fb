-- One nested record per published merchant.
WITH deals AS (
    SELECT
        merchant_id,
        {
            'dealid': dealid_j2,
            'categoryid': cat_id,
            'has_postpaid': bool_or(dealtype = 'POSTPAID'),
            'has_raffle': bool_or(is_raffle = 1)
        } AS entry
    FROM ${merchant_part1}
    WHERE dealid_j2 IS NOT NULL
    GROUP BY merchant_id, dealid_j2, cat_id
), profiles AS (
    SELECT
        merchant_id, merchantname, city,
        list_sort(list_distinct(list(merchantcid))) AS chain_ids,
        list_sort(list_distinct(list(merchantbaid))) AS account_ids
    FROM ${merchant_part1}
    GROUP BY ALL
)
SELECT
    merchant_id::BIGINT AS merchantid,
    merchantname AS name,
    city,
    chain_ids,
    account_ids,
    coalesce(entries, []) AS deals
FROM profiles
LEFT JOIN (
    SELECT merchant_id, list(entry ORDER BY entry.dealid) AS entries FROM deals GROUP BY merchant_id
) USING (merchant_id)
