-- The different in-house ratings of each order, merchant and deal.
SELECT DISTINCT
    voucher.orderid AS orderid2, tomemberid AS merchantid, voucher.dealid AS dealid, source, rating
FROM ratings_and_reviews,
    unnest(if(len(ratingcontext.vouchers) > 0, ratingcontext.vouchers, [NULL])) AS cited(voucher)
WHERE source = 'INHOUSE'
