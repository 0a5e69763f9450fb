"""Merchants, deals and the nested mappings between them.

Mappings store ids as strings. These are never parsed; the numeric ids are cast to strings instead,
so an id with padding or leading zeros matches nothing and a non-numeric one causes no cast error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    explode,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from vouchermart.functions import codes

# Maps each owner type to the mapping's array field that holds its ids.
OWNER_LIST_COLUMNS = {"CHAIN": "chain", "ACCOUNT": "businessaccount"}


def id_as_string(column: str) -> Column:
    """Cast a numeric id to the string format used in mappings."""
    return col(column).cast("string")


def city() -> Column:
    """Return the merchant's city without normalization."""
    return col("redemptionaddress.citytown").alias("city")


def merchants(merchant: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per merchant: ``merchantid`` and the given columns."""
    return merchant.select("merchantid", *columns).distinct()


def published_merchants(merchant: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per published merchant: ``merchantid`` and the given columns."""
    return merchants(merchant.filter("ispublished"), *columns)


def deal_mappings(mapping: DataFrame) -> DataFrame:
    """Filter to the mapping rows that describe a deal."""
    return mapping.filter(col("type") == codes.DEAL_MAPPING)


def listed_ids(entity_type: str) -> Column:
    """Return the distinct ids in a mapping's ``merchant``, ``chain`` or ``businessaccount`` array."""
    return array_distinct(f"mappings.{entity_type}.id")


def deal_listings(mapping: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each deal mapping by merchant: ``deal_key``, ``merchant_key`` and ``columns``."""
    return deal_mappings(mapping).select(
        col("id").alias("deal_key"),
        explode(array_compact(listed_ids("merchant"))).alias("merchant_key"),
        *columns,
    )


def listing_owners(mapping: DataFrame) -> DataFrame:
    """Explode ``deal_listings`` by each ``owner_type`` and ``owner_id`` in their mapping row."""
    owners = map_from_arrays(
        lit(list(OWNER_LIST_COLUMNS)),
        array([listed_ids(field) for field in OWNER_LIST_COLUMNS.values()]),
    )
    listing_keys = ["deal_key", "merchant_key"]
    return (
        deal_listings(mapping, owners.alias("owners"))
        .select(*listing_keys, explode("owners").alias("owner_type", "owner_ids"))
        .select(*listing_keys, "owner_type", explode("owner_ids").alias("owner_id"))
        .filter(col("owner_id").isNotNull())
    )


def deal_categories(deal: DataFrame) -> DataFrame:
    """Return one row per deal: ``dealid`` and ``category``."""
    return deal.select(col("_id").alias("dealid"), col("categoryid").alias("category"))


def prepaid_deals(deal: DataFrame) -> DataFrame:
    """Return the ``dealid`` of each contract without a postpaid unit."""
    is_postpaid = array_contains("units.contracttype", codes.POSTPAID).eqNullSafe(True)
    return deal.filter(~is_postpaid).select(col("_id").alias("dealid"))


def deal_terms(offer: DataFrame, deal: DataFrame) -> DataFrame:
    """Return one row per deal that has both an offer and a contract.

    ``raffle`` and ``postpaid`` are arrays of the distinct flags across the deal's units, so they
    hold one or two booleans regardless of the unit count. Both are ``[False]`` if it has no units.
    """
    offer_terms = offer.select(
        "_id", _distinct_unit_flags("offers.units.otype", codes.RAFFLE).alias("raffle")
    )
    contract_terms = deal.select(
        "_id",
        "categoryid",
        _distinct_unit_flags("units.contracttype", codes.POSTPAID).alias("postpaid"),
    )
    return offer_terms.join(contract_terms, "_id").withColumnRenamed("_id", "dealid")


def _distinct_unit_flags(codes_column: str, target_code: str) -> Column:
    matches = transform(codes_column, lambda code: code.eqNullSafe(target_code))
    return when(size(codes_column) > 0, array_distinct(matches)).otherwise(lit([False]))
