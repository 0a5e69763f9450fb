-- Each different version of a voucher with its order, in major units.
SELECT DISTINCT
    orderid AS a_orderid_header,
    customerid AS user_id,
    source AS platform,
    ispaid,
    (totalprice * 0.01)::DECIMAL(18, 2) AS totalprice_,
    order_date AS date_,
    promocode,
    ((totalprice - payable) * 0.01)::DECIMAL(18, 2) AS promoamount_,
    (unitprice * 0.01)::DECIMAL(18, 2) AS unitprice_,
    (flatcommission * 0.01)::DECIMAL(18, 2) AS flatcommission_,
    marginpercentage,
    order_status,
    merchantid,
    dealid,
    (cashbackamount * 0.01)::DECIMAL(18, 2) AS nb_cashback,
    orderlineid AS voucher_id,
    if(ispaid = 't', unitprice * 0.01, NULL)::DECIMAL(18, 2) AS gb,
    coalesce(flatcommission * 0.01, marginpercentage * unitprice * 0.0001)::DECIMAL(18, 4) AS gr
FROM order_line
JOIN ${dated_orders} USING (orderid)
LEFT JOIN (
    VALUES (14, 'Accepted'), (15, 'Redeemed'), (16, 'Refunded'), (17, 'Cancelled')
) AS statuses(status, order_status) USING (status)
