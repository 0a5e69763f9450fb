"""Tests for the six merchant tables: full datasets against their SQL specs, plus edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_spec,
    make_mapping,
    make_order,
    make_outlet,
    make_outlet_report,
    make_review,
    collect_sorted_rows,
)
from vouchermart.plans import jobs
from vouchermart.plans.loads import LOADS

TABLES = [name for name, load in LOADS.items() if load.job == "merchant"]


def make_offer(dealid, *offer_types):
    return {
        "_id": dealid,
        "offers": {"units": [{"otype": offer_type} for offer_type in offer_types]},
    }


def make_deal(dealid, *contract_types):
    return {
        "_id": dealid,
        "categoryid": "SPA",
        "units": [{"contracttype": c} for c in contract_types],
    }


@pytest.mark.parametrize("name", TABLES)
def test_single_table_load_matches_spec(spark, source_dir, name):
    assert_matches_spec(getattr(jobs, name)(spark, source_dir), name, source_dir)


def test_catalog_lists_all_combinations_and_keeps_merchants_without_deals(table_of):
    catalog_df = table_of(
        "merchant_part1",
        merchant=[
            make_outlet(1),
            make_outlet(1),
            make_outlet(2),
            make_outlet(3, ispublished=None),
        ],
        deal_mapping=[
            make_mapping(7, [1, 1, 3], chains=["a", "b"], accounts=["x"]),
            make_mapping(8, [1]),
            make_mapping(9, [" 2", "02", "two"]),
            make_mapping(9, [2], kind="Deal"),
        ],
    )
    assert collect_sorted_rows(
        catalog_df, "merchant_id", "dealid_j2", "merchantcid", "merchantbaid"
    ) == [
        ("1", "7", "a", "x"),
        ("1", "7", "b", "x"),
        ("1", "8", None, None),
        ("2", None, None, None),
    ]


def test_deal_terms_require_offer_and_deal_and_default_to_prepaid_non_raffle(table_of):
    catalog_df = table_of(
        "merchant_part1",
        merchant=[make_outlet(1)],
        deal_mapping=[make_mapping(dealid, [1]) for dealid in (7, 8, 9)],
        offer=[make_offer(7, "RAF", "raf", None), make_offer(8)],
        deal=[make_deal(7, "PAL", "PAL"), make_deal(8), make_deal(9, "PAL")],
    )
    assert collect_sorted_rows(
        catalog_df, "dealid_j2", "cat_id", "dealtype", "is_raffle"
    ) == [
        ("7", "SPA", "POSTPAID", 0),
        ("7", "SPA", "POSTPAID", 1),
        ("8", "SPA", "PREPAID", 0),
        ("9", None, None, None),
    ]


def test_rating_order_and_deal_come_from_same_voucher(table_of):
    lowercase_source_review = make_review(1, 1, source="inhouse")
    reviews = [
        make_review(1, 5, (10, 7), (11, 8), (10, 7)),
        make_review(1, 3),
        lowercase_source_review,
    ]
    ratings_df = table_of("rating_source_nb_without_avg", ratings_and_reviews=reviews)
    assert collect_sorted_rows(ratings_df, "orderid2", "dealid", "rating") == [
        (None, None, 3),
        (10, 7, 5),
        (11, 8, 5),
    ]


def test_duplicate_order_header_counts_rating_twice_in_average(table_of):
    headers = [make_order(10), make_order(10), make_order(11)]
    reviews = [
        make_review(1, 5, (10, 7)),
        make_review(1, 1, (11, 7)),
        make_review(1, None, (11, 8)),
    ]
    averages_df = table_of(
        "rating_source_nb", order_header=headers, ratings_and_reviews=reviews
    )
    assert collect_sorted_rows(averages_df) == [
        (date(2024, 3, 1), 1, 7, "INHOUSE", Decimal("3.67"))
    ]


def test_external_review_excludes_merchant_unless_merchant_id_is_null(table_of):
    inhouse_reviews = [
        make_review(merchantid, 4, (10, 7)) for merchantid in (1, 2, None)
    ]
    external_reviews = [
        make_review(2, None, source="ZOMATO"),
        make_review(None, 3, source="TRIPADVISOR"),
    ]
    averages_df = table_of(
        "rating_source_nb",
        order_header=[make_order(10)],
        ratings_and_reviews=inhouse_reviews + external_reviews,
    )
    assert collect_sorted_rows(averages_df, "merchantid") == [(None,), (1,)]


def test_outlet_day_joins_all_matching_merchant_ratings(table_of):
    outlet_days_df = table_of(
        "merchant_part2",
        outlets_open_with_deals=[
            make_outlet_report("2024-03-01", 1),
            make_outlet_report("2024-03-02", 1, status=None),
            make_outlet_report("2024-03-02", 2, status="live outlet"),
        ],
        order_header=[make_order(10)],
        ratings_and_reviews=[
            make_review(1, 5, (10, 7)),
            make_review(1, 2, (10, 8)),
            make_review(2, 3, source="ZOMATO"),
            make_review(2, None, source="TRIPADVISOR"),
        ],
    )
    assert collect_sorted_rows(
        outlet_days_df, "m_id", "is_live", "source", "avgrating"
    ) == [
        (1, 0, None, None),
        (1, 1, "INHOUSE", Decimal(2)),
        (1, 1, "INHOUSE", Decimal(5)),
        (2, 0, "TRIPADVISOR", None),
        (2, 0, "ZOMATO", Decimal(3)),
    ]
