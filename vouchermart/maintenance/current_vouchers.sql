-- The winning version of each voucher.
SELECT
    orderlineid, orderid, unitprice, flatcommission, marginpercentage, status, merchantid, dealid,
    cashbackamount
FROM order_line
QUALIFY 1 = row_number() OVER (
    PARTITION BY orderlineid
    ORDER BY
        if(status BETWEEN 14 AND 17, status, 0) DESC, status DESC NULLS LAST, orderid DESC,
        unitprice DESC NULLS LAST, flatcommission DESC NULLS LAST, marginpercentage DESC NULLS LAST,
        merchantid DESC NULLS LAST, dealid DESC NULLS LAST, cashbackamount DESC NULLS LAST
)
