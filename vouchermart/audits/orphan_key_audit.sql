-- Null and dangling keys on each link between the sources.
WITH links(link_name, target, keys) AS (
    SELECT 'line_order', 'order', list(orderid::VARCHAR) FROM order_line
    UNION ALL SELECT 'bom_order', 'order', list(orderid::VARCHAR) FROM order_bom
    UNION ALL SELECT 'payment_order', 'order', list(orderid::VARCHAR) FROM payment_transaction
    UNION ALL SELECT 'review_order', 'order', list(voucher.orderid::VARCHAR)
        FROM (SELECT unnest(ratingcontext.vouchers) AS voucher FROM ratings_and_reviews)
    UNION ALL SELECT 'line_merchant', 'merchant', list(merchantid::VARCHAR) FROM order_line
    UNION ALL SELECT 'outlet_merchant', 'merchant', list(merchant_id::VARCHAR)
        FROM outlets_open_with_deals
    UNION ALL SELECT 'review_merchant', 'merchant', list(tomemberid::VARCHAR)
        FROM ratings_and_reviews
    UNION ALL SELECT 'mapping_merchant', 'merchant', list(outlet.id)
        FROM (SELECT unnest(mappings.merchant) AS outlet FROM deal_mapping WHERE type = 'deal')
    UNION ALL SELECT 'line_deal', 'deal', list(dealid::VARCHAR) FROM order_line
    UNION ALL SELECT 'outlet_deal', 'deal', list(deal_id::VARCHAR) FROM outlets_open_with_deals
    UNION ALL SELECT 'offer_deal', 'deal', list(_id::VARCHAR) FROM offer
    UNION ALL SELECT 'mapping_deal', 'deal', list(id) FROM deal_mapping WHERE type = 'deal'
), targets(target, found) AS (
    SELECT 'order', orderid::VARCHAR FROM order_header
    UNION SELECT 'merchant', merchantid::VARCHAR FROM merchant
    UNION SELECT 'deal', _id::VARCHAR FROM deal
), uses AS (
    SELECT link_name, used.target, key, if(found IS NULL, key, NULL) AS orphan
    FROM (SELECT link_name, target, unnest(keys) AS key FROM links) AS used
    LEFT JOIN targets ON targets.target = used.target AND found = key
)
SELECT
    link_name,
    count(uses.target) AS reference_count,
    count(uses.target) - count(key) AS null_count,
    count(orphan) AS orphan_count,
    count(DISTINCT orphan) AS orphan_keys
FROM links
LEFT JOIN uses USING (link_name)
GROUP BY link_name
