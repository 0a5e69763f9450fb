-- Voucher billing with the merchant-funded cashback of the whole order.
SELECT DISTINCT
    date_, a_orderid_header AS orderid_, user_id, platform, merchantid, dealid, ispaid,
    totalprice_, promocode, promoamount_, order_status, voucher_id, nb_cashback,
    (
        SELECT sum(cashbackamount * 0.01) FROM order_bom WHERE orderid = a_orderid_header
    )::DECIMAL(18, 2) AS merchant_cashback,
    gb, gr
FROM ${transaction_headerline}
