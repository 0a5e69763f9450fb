"""Declared schemas of the source tables. Money is in minor units, 100 to the major unit."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(**fields))


SCHEMAS: dict[str, StructType] = {
    # One order. Rows with the same orderid are duplicates; createdat is in epoch milliseconds.
    "order_header": _struct_type(
        orderid=BIGINT,
        customerid=BIGINT,
        source=TEXT,
        ispaid=TEXT,
        totalprice=BIGINT,
        payable=BIGINT,
        createdat=BIGINT,
        promocode=TEXT,
    ),
    # One voucher of an order, possibly in several versions.
    "order_line": _struct_type(
        orderid=BIGINT,
        orderlineid=BIGINT,
        unitprice=BIGINT,
        flatcommission=BIGINT,
        marginpercentage=INT,
        status=INT,
        merchantid=BIGINT,
        dealid=BIGINT,
        cashbackamount=BIGINT,
    ),
    # One merchant-funded cashback entry of an order.
    "order_bom": _struct_type(orderid=BIGINT, cashbackamount=BIGINT),
    # One payment attempt.
    "payment_transaction": _struct_type(
        orderid=BIGINT,
        transactiontype=INT,
        paymentmode=INT,
        failurereason=INT,
        status=INT,
        paymentflag=INT,
    ),
    # One outlet. Rows with the same merchantid are duplicates.
    "merchant": _struct_type(
        merchantid=BIGINT,
        name=TEXT,
        ispublished=BooleanType(),
        redemptionaddress=_struct_type(citytown=TEXT),
    ),
    # The merchants, chains and business accounts linked to a deal or another object.
    "deal_mapping": _struct_type(
        id=TEXT,
        type=TEXT,
        mappings=_struct_type(
            merchant=_struct_array_type(id=TEXT),
            chain=_struct_array_type(id=TEXT),
            businessaccount=_struct_array_type(id=TEXT),
        ),
    ),
    # The sales terms of a deal; _id is unique.
    "offer": _struct_type(
        _id=BIGINT, offers=_struct_type(units=_struct_array_type(otype=TEXT))
    ),
    # The contract terms of a deal; _id is unique.
    "deal": _struct_type(
        _id=BIGINT, categoryid=TEXT, units=_struct_array_type(contracttype=TEXT)
    ),
    # One review of a merchant, with the vouchers it references.
    "ratings_and_reviews": _struct_type(
        tomemberid=BIGINT,
        source=TEXT,
        rating=INT,
        ratingcontext=_struct_type(
            vouchers=_struct_array_type(orderid=BIGINT, dealid=BIGINT)
        ),
    ),
    # A deal at an outlet on a local date.
    "outlets_open_with_deals": _struct_type(
        reporting_date=DateType(),
        deal_id=BIGINT,
        merchant_id=BIGINT,
        outlet_live_status=TEXT,
    ),
    # A voucher status change, with its event time and arrival time in epoch milliseconds.
    "voucher_event": _struct_type(
        orderlineid=BIGINT, status=INT, changedat=BIGINT, receivedat=BIGINT
    ),
    # A bill paid at an outlet, independent of any order. Rows with the same billid are duplicates.
    "outlet_bill": _struct_type(
        billid=BIGINT,
        customerid=BIGINT,
        merchantid=BIGINT,
        amount=BIGINT,
        paidat=BIGINT,
    ),
}

# The ten sources that the nightly refresh reads.
NIGHTLY_SOURCES = [
    name for name in SCHEMAS if name not in ("voucher_event", "outlet_bill")
]
