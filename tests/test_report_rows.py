"""Check exact report outputs against hand-calculated results for small inputs."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    make_order_line,
    local_ms,
    make_mapping,
    make_order,
    make_outlet,
    make_payment,
    make_outlet_report,
    make_review,
    collect_sorted_rows,
)
from vouchermart.reports import REPORTS

MARCH = "2024-03-01"
APRIL = "2024-04-01"
PAUSED = "Paused Outlet"


@pytest.fixture
def rows_of(spark, sources_of):
    """Provide a report runner that sorts rows, converts dates to strings and rounds to four decimals."""

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 4)
        return str(value) if isinstance(value, date) else value

    def run_report(name, **tables):
        return [
            tuple(map(normalize_value, row))
            for row in collect_sorted_rows(REPORTS[name](spark, sources_of(**tables)))
        ]

    return run_report


def make_cashback(orderid, amount):
    return {"orderid": orderid, "cashbackamount": amount}


def test_column_profile_counts_nulls_distinct_values_and_duplicates(rows_of):
    cashbacks = [
        make_cashback(1, 5),
        make_cashback(1, 5),
        make_cashback(2, None),
        make_cashback(2, None),
        make_cashback(3, 5),
    ]
    profile = rows_of("source_column_profile", order_bom=cashbacks)
    assert [row[1:] for row in profile if row[0] in ("offer", "order_bom")] == [
        ("_id", 0, 0, 0, 0),
        ("offers", 0, 0, None, 0),
        ("cashbackamount", 5, 2, 1, 2),
        ("orderid", 5, 0, 3, 2),
    ]


def test_orphan_audit_counts_references_and_distinct_keys(rows_of):
    relationships = rows_of(
        "orphan_key_audit",
        order_header=[make_order(1)] * 2,
        order_line=[
            make_order_line(1, 1),
            make_order_line(2, 2, merchantid=None),
            make_order_line(2, 3),
        ],
        merchant=[make_outlet(1)],
        deal=[{"_id": 1}],
        deal_mapping=[
            make_mapping(1, ["1", "01"]),
            make_mapping(2, ["9"], kind="offer"),
        ],
    )
    assert len(relationships) == 12
    assert [row for row in relationships if row[1]] == [
        ("line_deal", 3, 0, 0, 0),
        ("line_merchant", 3, 1, 0, 0),
        ("line_order", 3, 0, 2, 1),
        ("mapping_deal", 1, 0, 0, 0),
        ("mapping_merchant", 2, 0, 1, 1),
    ]


def test_null_code_is_unmapped_except_for_failure_reason(rows_of):
    orders = [
        make_order(1),
        make_order(2, ispaid="T"),
        make_order(2, ispaid="T"),
        make_order(3, ispaid=None),
    ]
    attempts = [make_payment(1, paymentmode=8), make_payment(1, paymentmode=9)]
    assert rows_of(
        "unmapped_code_audit", order_header=orders, payment_transaction=attempts
    ) == [
        ("order_header", "ispaid", None, 1, 0.25),
        ("order_header", "ispaid", "T", 2, 0.5),
        ("payment_transaction", "paymentmode", "9", 1, 0.5),
    ]


def test_order_totals_are_reconciled_against_max_price_per_voucher(rows_of):
    assert rows_of(
        "order_total_reconciliation",
        order_header=[
            make_order(1),
            make_order(2),
            make_order(3, totalprice=None),
            make_order(4, totalprice=None),
        ],
        order_line=[
            make_order_line(1, 1),
            make_order_line(1, 1, unitprice=5),
            make_order_line(2, 2, unitprice=999),
            make_order_line(3, 3),
            make_order_line(5, 5),
        ],
    ) == [
        (2, "MISMATCH", 1, 10, 9.99, 0.01),
        (3, "NO_TOTAL", 1, None, 10, None),
        (4, "NO_LINES", 0, None, None, None),
        (5, "NO_HEADER", 1, None, 10, None),
    ]


def test_paid_flag_is_reconciled_against_payment_transactions(rows_of):
    attempts = [
        make_payment(1),
        make_payment(2, status=21),
        *[make_payment(3, status=22)] * 2,
        make_payment(4),
    ]
    orders = [make_order(1), make_order(2), make_order(3), make_order(4, ispaid=None)]
    actual = rows_of(
        "paid_flag_reconciliation", order_header=orders, payment_transaction=attempts
    )
    assert actual == [
        (2, "PAID_NO_PAYMENT", MARCH, 10, 0, 0, 0),
        (3, "PAID_NO_SUCCESS", MARCH, 10, 2, 0, 2),
        (4, "UNPAID_WITH_SUCCESS", MARCH, 10, 1, 1, 0),
    ]


def test_payment_fanout_reports_duplicated_and_dropped_orders(rows_of):
    assert rows_of(
        "payment_fanout_overcount",
        order_header=[make_order(1), make_order(2)],
        order_line=[make_order_line(1, 1), make_order_line(2, 2, unitprice=700)],
        payment_transaction=[
            make_payment(1, paymentmode=mode) for mode in (1, 2, 4, 5)
        ],
    ) == [(MARCH, 2, 3, 17, 30, 1, 7, 1, 20)]


def test_catalog_fanout_multiplies_outlet_days_by_chains_and_external_ratings(rows_of):
    assert rows_of(
        "catalog_fanout_overcount",
        merchant=[make_outlet(1)],
        deal_mapping=[make_mapping(1, [1], chains=["x", "y", "z"])],
        ratings_and_reviews=[
            make_review(1, rating, source="ZOMATO") for rating in (4, 5, 5)
        ],
        outlets_open_with_deals=[
            make_outlet_report(MARCH),
            make_outlet_report(MARCH),
            make_outlet_report(APRIL, status=PAUSED),
        ],
    ) == [(1, 1, 3, 2, 1, 12, 6, 6)]


def test_dropped_outlet_audit_reports_first_matching_reason(rows_of):
    listings = [(1, 1), (None, 1), (9, 9), (2, 9), (1, 9), (3, 1)]
    assert rows_of(
        "dropped_outlet_audit",
        merchant=[make_outlet(1), make_outlet(2, ispublished=None), make_outlet(3)],
        deal_mapping=[make_mapping(1, [1, " 3"])],
        outlets_open_with_deals=[
            *(make_outlet_report(MARCH, *ids) for ids in listings),
            make_outlet_report(APRIL, 3, 1, PAUSED),
        ],
    ) == [
        (None, 1, "NULL_KEY", 1, 1),
        (1, 9, "UNMAPPED_DEAL", 1, 1),
        (2, 9, "UNPUBLISHED", 1, 1),
        (3, 1, "NOT_LISTED", 2, 1),
        (9, 9, "UNKNOWN_MERCHANT", 1, 1),
    ]


def test_review_verification_requires_redeemed_voucher(rows_of):
    reviews = [
        make_review(1, 5, (1, 1), (1, 1)),
        make_review(1, 1),
        make_review(1, 2, (1, 9)),
        make_review(1, 10, (2, 1)),
    ]
    lines = [
        make_order_line(1, 1, status=14),
        make_order_line(1, 1),
        make_order_line(2, 2, status=16),
    ]
    actual = rows_of(
        "review_voucher_verification", ratings_and_reviews=reviews, order_line=lines
    )
    assert actual == [(1, 4, 1, 1, 1, 1, 4.5, 5)]


def test_daily_revenue_counts_order_level_amounts_once(rows_of):
    assert rows_of(
        "daily_platform_revenue",
        order_header=[
            *[make_order(1, payable=900)] * 2,
            make_order(2, customerid=None),
            make_order(3, ispaid="f"),
        ],
        order_line=[
            make_order_line(1, 1),
            make_order_line(1, 1),
            make_order_line(1, 2, flatcommission=250, cashbackamount=30),
            make_order_line(3, 3),
        ],
        order_bom=[make_cashback(1, 20)] * 2,
    ) == [(MARCH, "web", 2, 1, 2, 20, 3.5, 0.3, 1, 0.4, 2.2)]


def test_rollup_counts_distinct_orders_per_subtotal(rows_of):
    assert rows_of(
        "city_category_revenue_rollup",
        order_header=[make_order(1, "2024-03-31 23:59")],
        order_line=[make_order_line(1, 1), make_order_line(1, 2, dealid=2)],
        merchant=[make_outlet(1, ispublished=False)] * 2,
        deal=[{"_id": 1, "categoryid": "spa"}],
    ) == [
        (0, None, None, None, 2, 1, 20, 2),
        (1, MARCH, None, None, 2, 1, 20, 2),
        (2, MARCH, "Northtown", None, 2, 1, 20, 2),
        (3, MARCH, "Northtown", None, 1, 1, 10, 1),
        (3, MARCH, "Northtown", "spa", 1, 1, 10, 1),
    ]


def test_cost_allocation_uses_largest_remainder_with_lowest_id_tiebreak(rows_of):
    prices = [(1, 1, 100), (1, 2, 200), (2, 3, None), (2, 4, -5)]
    assert rows_of(
        "voucher_cost_allocation",
        order_header=[make_order(1, payable=900), make_order(2, payable=1003)],
        order_line=[
            make_order_line(orderid, orderlineid, unitprice=price)
            for orderid, orderlineid, price in prices
        ],
        order_bom=[make_cashback(1, 1)] * 2,
    ) == [(1, 1, 0.33, 0.01), (1, 2, 0.67, 0.01), (2, 3, -0.02, 0), (2, 4, -0.01, 0)]


def test_deal_profitability_excludes_refunded_revenue_and_includes_losses(rows_of):
    lines = [
        make_order_line(1, 1),
        make_order_line(1, 2, cashbackamount=150),
        make_order_line(1, 3),
        make_order_line(1, 3, status=16),
    ]
    actual = rows_of(
        "deal_profitability",
        order_header=[make_order(1, payable=970)],
        order_line=lines,
    )
    assert actual == [(1, 3, 1, 1, 20, 0.3, 0.015)]


def test_promo_acquisition_is_attributed_only_to_first_paid_order(rows_of):
    orders = [
        make_order(1, "2024-02-01"),
        make_order(2, promocode=" save", payable=800),
        make_order(3, "2024-02-01", customerid=2, promocode="SAVE", ispaid="f"),
        make_order(4, APRIL, customerid=2, promocode="Save "),
        make_order(5, promocode=" "),
    ]
    actual = rows_of("promo_code_performance", order_header=orders)
    assert actual == [("SAVE", 3, 2, 2, 1, 20, 2, MARCH, APRIL)]


def test_full_line_revenue_is_attributed_once_per_owner(rows_of):
    assert rows_of(
        "chain_account_revenue",
        order_header=[make_order(1)],
        order_line=[
            make_order_line(1, 1),
            make_order_line(1, 2, merchantid=2),
            make_order_line(1, 3, merchantid=3),
        ],
        deal_mapping=[
            make_mapping(1, [1, 2], chains=["x"]),
            make_mapping(1, [1], ["x", "x"], ["a"]),
        ],
    ) == [("ACCOUNT", "a", MARCH, 1, 1, 10, 1), ("CHAIN", "x", MARCH, 2, 2, 20, 2)]


def test_deal_is_postpaid_if_any_unit_is_postpaid(rows_of):
    lines = [
        make_order_line(1, n, status=status)
        for n, status in enumerate([14, 15, 15, 16, None])
    ]
    assert rows_of(
        "deal_type_voucher_outcomes",
        order_header=[make_order(1)],
        order_line=[*lines, make_order_line(1, 9, dealid=2, status=17)],
        offer=[{"_id": 1}],
        deal=[{"_id": 1, "units": [{}, {"contracttype": "PAL"}]}, {"_id": 2}],
    ) == [
        (MARCH, None, None, 1, 0, 0, 0, 1, 0, 0, 0),
        (MARCH, "POSTPAID", 0, 5, 1, 2, 1, 0, 1, 0.4, 0.2),
    ]


def test_top_deal_share_denominator_includes_all_deals(rows_of):
    lines = [
        make_order_line(
            1, dealid, dealid=dealid, unitprice=9000 if dealid == 12 else 1000
        )
        for dealid in range(1, 13)
    ]
    top_deals = rows_of(
        "top_deals_per_city",
        order_header=[make_order(1)],
        order_line=lines,
        merchant=[make_outlet(1)],
    )
    assert top_deals[0] == ("Northtown", MARCH, 1, 12, 1, 90, 0.45)
    assert top_deals[1:] == [
        ("Northtown", MARCH, dealid + 1, dealid, 1, 10, 0.05) for dealid in range(1, 10)
    ]


def test_trailing_billing_windows_exclude_sales_after_7_28_and_56_days(rows_of):
    days = [
        MARCH,
        "2024-03-07",
        "2024-03-08",
        "2024-03-28",
        "2024-03-29",
        "2024-04-25",
        "2024-04-26",
    ]
    actual = rows_of(
        "merchant_trailing_billing",
        order_header=[make_order(n, day) for n, day in enumerate(days)],
        order_line=[make_order_line(n, n, unitprice=100 * 2**n) for n in range(7)],
    )
    assert [row[2:] for row in actual] == [
        (1, 1, 1, 0, None),
        (2, 3, 3, 0, None),
        (4, 6, 7, 0, None),
        (8, 8, 15, 0, None),
        (16, 24, 30, 1, 30),
        (32, 32, 48, 15, 3.2),
        (64, 96, 96, 30, 3.2),
    ]


def test_unredeemed_vouchers_change_aging_bucket_after_30_90_and_180_days(rows_of):
    days = [
        "2024-05-31",
        "2024-05-30",
        APRIL,
        "2024-03-31",
        "2024-01-02",
        "2024-01-01",
        "2024-07-01",
        MARCH,
    ]
    assert rows_of(
        "unredeemed_voucher_aging",
        order_header=[make_order(n, day) for n, day in enumerate(days)],
        order_line=[
            *(make_order_line(n, n, status=14) for n in range(8)),
            make_order_line(7, 7),
        ],
    ) == [
        (1, "0-30", 1, 10, "2024-05-31"),
        (1, "181+", 1, 10, "2024-01-01"),
        (1, "31-90", 2, 20, APRIL),
        (1, "91-180", 2, 20, "2024-01-02"),
    ]


def test_redemption_curves_right_censor_open_vouchers(rows_of):
    status_changes = [
        (1, 15, "2024-02-29"),
        (1, 15, "2024-03-03"),
        (2, 15, APRIL),
        (2, 16, APRIL),
        (3, 15, "2024-07-01"),
    ]
    assert rows_of(
        "voucher_redemption_curves",
        order_header=[make_order(1), make_order(2, "2024-06-28")],
        order_line=[
            make_order_line(1, 1),
            make_order_line(1, 2),
            make_order_line(1, 3),
            make_order_line(2, 4),
        ],
        voucher_event=[
            {"orderlineid": n, "status": status, "changedat": local_ms(day)}
            for n, status, day in status_changes
        ],
    ) == [(None, 2, 4, 1, 0, 0.75, 0.25, 0), (None, 31, 2, 0, 1, 0.375, 0.25, 0.375)]


def test_gateway_alert_triggers_at_five_failures_and_twice_baseline_rate(rows_of):
    def make_attempts(orderid, mode, failure_count, success_count):
        failure = make_payment(orderid, paymentmode=mode, status=22, failurereason=mode)
        return [failure] * failure_count + [
            make_payment(orderid, paymentmode=mode)
        ] * success_count

    baseline_attempts = [
        row for mode in (1, 2, 3) for row in make_attempts(1, mode, 1, 5)
    ]
    actual = rows_of(
        "gateway_daily_failures",
        order_header=[make_order(1), make_order(2, "2024-03-29")],
        payment_transaction=[
            *baseline_attempts,
            *make_attempts(2, 1, 5, 10),
            *make_attempts(2, 2, 5, 11),
            *make_attempts(2, 3, 4, 0),
        ],
    )
    assert [row[1:] for row in actual[2:]] == [
        ("PayU", 6, 1, 1, 0.1667, None, False),
        ("MobiKwik", 4, 4, 0, 1, 0.1667, False),
        ("PayTM", 16, 5, 0, 0.3125, 0.1667, False),
        ("PayU", 15, 5, 5, 0.3333, 0.1667, True),
    ]


def test_order_is_lost_if_any_tender_never_succeeds(rows_of):
    attempts = [
        make_payment(1),
        make_payment(2, status=22),
        make_payment(2),
        make_payment(3),
    ]
    actual = rows_of(
        "payment_mix_and_retries",
        order_header=[make_order(n) for n in (1, 2, 3, 4)],
        payment_transaction=[*attempts, make_payment(3, transactiontype=1, status=22)],
    )
    assert actual == [
        (MARCH, "web", "BOTH", 1, 2, 0, 0, 1, 10),
        (MARCH, "web", "CASH", 2, 3, 1, 1, 0, 0),
        (MARCH, "web", "NONE", 1, 0, 0, 0, 0, 0),
    ]


def test_cohort_is_determined_by_first_order(rows_of):
    orders = [
        make_order(1),
        make_order(2, customerid=2, promocode=" "),
        make_order(3, "2024-05-01", promocode="X"),
    ]
    orders.append(make_order(4, customerid=3, promocode="X"))
    assert rows_of("customer_cohort_retention", order_header=orders) == [
        (MARCH, False, 0, 2, 2, 1, 20, 20),
        (MARCH, False, 2, 2, 1, 0.5, 10, 30),
        (MARCH, True, 0, 1, 1, 1, 10, 10),
    ]


def test_deal_pairs_require_minimum_support_of_three_baskets(rows_of):
    baskets = [(1, 2, 2), (1, 2, 3), (1, 2, 3), (1,), (4,), (None,)]
    assert rows_of(
        "deals_bought_together",
        order_header=[make_order(n) for n in range(6)],
        order_line=[
            make_order_line(n, n, dealid=dealid)
            for n, basket in enumerate(baskets)
            for dealid in basket
        ],
    ) == [(1, 2, 3, 4, 3, 0.75, 1, 1.25)]


def test_listing_is_live_if_any_report_is_live(rows_of):
    reports = [
        make_outlet_report(MARCH),
        make_outlet_report(MARCH, status=PAUSED),
        make_outlet_report(MARCH, 1, 2),
        make_outlet_report(MARCH, 3),
    ]
    assert rows_of(
        "city_live_supply",
        merchant=[make_outlet(1), make_outlet(2), make_outlet(3, ispublished=False)],
        outlets_open_with_deals=[
            *reports,
            make_outlet_report(MARCH, 2, 1, "live outlet"),
            make_outlet_report(MARCH, 2, None),
        ],
    ) == [(MARCH, "Northtown", 3, 2, 2, 1, 2, 0.6667)]


def test_outlet_day_sales_include_report_only_and_sale_only_days(rows_of):
    assert rows_of(
        "outlet_day_sales",
        order_header=[make_order(1)],
        order_line=[make_order_line(1, 1)],
        outlets_open_with_deals=[
            make_outlet_report("2024-02-29"),
            make_outlet_report("2024-03-04", status=PAUSED),
        ],
    ) == [
        ("2024-02-29", 1, 1, 1, 0, 0, 0, None),
        (MARCH, 1, 1, None, 1, 10, 1, 0),
        ("2024-03-04", 1, 1, 0, 0, 0, 0, 3),
    ]


def test_live_report_becomes_stale_at_two_days_old(rows_of):
    days = ["2024-02-29", MARCH, "2024-03-02 23:59", "2024-03-03", "2024-04-05"]
    assert rows_of(
        "sales_outside_live_days",
        order_header=[make_order(n, day) for n, day in enumerate(days)],
        order_line=[make_order_line(n, n) for n in range(5)],
        outlets_open_with_deals=[
            make_outlet_report(MARCH),
            make_outlet_report(APRIL, status=PAUSED),
        ],
    ) == [
        (0, 1, 1, "2024-02-29", 1, None, "NO_REPORT"),
        (3, 1, 1, "2024-03-03", 1, MARCH, "STALE"),
        (4, 1, 1, "2024-04-05", 1, APRIL, "NOT_LIVE"),
    ]


def test_all_merchants_churn_in_month_without_reports(rows_of):
    reports = [
        make_outlet_report("2024-01-31"),
        make_outlet_report("2024-01-05", 2),
        make_outlet_report("2024-02-01"),
        make_outlet_report(APRIL, 2),
    ]
    assert rows_of("merchant_monthly_churn", outlets_open_with_deals=reports) == [
        ("2024-01-01", 2, 2, 0, 0, 0, None),
        ("2024-02-01", 1, 0, 1, 0, 1, 0.5),
        (MARCH, 0, 0, 0, 0, 1, 1),
        (APRIL, 1, 0, 0, 1, 0, None),
    ]


def test_status_period_ends_on_date_gap_or_status_change(rows_of):
    reports = [make_outlet_report(f"2024-03-0{day}") for day in (1, 2, 4)] + [
        make_outlet_report("2024-03-05", status=None)
    ]
    assert rows_of("outlet_status_history", outlets_open_with_deals=reports) == [
        (1, 1, MARCH, "2024-03-02", 1, 2, False),
        (1, 1, "2024-03-04", "2024-03-04", 1, 1, False),
        (1, 1, "2024-03-05", "2024-03-05", 0, 1, True),
    ]


def test_scorecard_smooths_ratings_towards_source_mean(rows_of):
    reviews = [make_review(1, rating) for rating in (2, 4, 5, 5, 10)] + [
        make_review(2, 4)
    ]
    assert rows_of("merchant_rating_scorecard", ratings_and_reviews=reviews) == [
        (1, "INHOUSE", 4, 0, 1, 0, 1, 2, 4, 4.5, 4),
        (2, "INHOUSE", 1, 0, 0, 0, 1, 0, 4, 4, 4),
    ]
    actual = rows_of(
        "merchant_rating_scorecard",
        ratings_and_reviews=[make_review(1, 5), make_review(2, 2)],
    )
    assert [row[-1] for row in actual] == [3.75, 3.25]


def test_recent_rating_uses_90_day_window(rows_of):
    assert rows_of(
        "running_inhouse_rating",
        order_header=[make_order(1), make_order(2, APRIL)],
        ratings_and_reviews=[
            make_review(1, 2, (1, 1), (1, 2)),
            make_review(1, 5, (2, 1)),
        ],
        outlets_open_with_deals=[
            make_outlet_report(day)
            for day in ("2024-02-29", "2024-05-29", "2024-05-30")
        ],
    ) == [
        ("2024-02-29", 1, 0, None, 0, None),
        ("2024-05-29", 1, 2, 3.5, 2, 3.5),
        ("2024-05-30", 1, 2, 3.5, 1, 5),
    ]


def test_rating_band_rounds_down_and_counts_sales_on_live_days(rows_of):
    assert rows_of(
        "rating_band_sales",
        order_header=[make_order(1), make_order(2, APRIL)],
        order_line=[make_order_line(1, 1), make_order_line(2, 2)],
        ratings_and_reviews=[
            make_review(1, 5),
            make_review(1, 5),
            make_review(1, 4, source="ZOMATO"),
            make_review(1, 0),
        ],
        outlets_open_with_deals=[
            make_outlet_report(MARCH),
            make_outlet_report("2024-03-02"),
            make_outlet_report(APRIL, status=PAUSED),
        ],
        deal=[{"_id": 1, "categoryid": "spa"}],
    ) == [("spa", 4.5, 1, 2, 1, 10, 5)]


def test_catalog_documents_include_only_published_merchants(rows_of):
    assert rows_of(
        "merchant_catalog_documents",
        merchant=[
            make_outlet(1),
            make_outlet(1),
            make_outlet(2),
            make_outlet(3, ispublished=False),
        ],
        deal_mapping=[
            make_mapping(9, [1, 3, 4], ["y", "x"]),
            make_mapping(10, [1], ["x"], ["a"]),
        ],
        offer=[{"_id": 9, "offers": {"units": [{"otype": "RAF"}]}}],
        deal=[{"_id": 9, "categoryid": "spa"}],
    ) == [
        (
            1,
            "Cafe",
            "Northtown",
            ["x", "y"],
            ["a"],
            [("10", None, None, None), ("9", "spa", False, True)],
        ),
        (2, "Cafe", "Northtown", [], [], []),
    ]


def test_audience_overlap_includes_pairs_at_20_percent_jaccard_threshold(rows_of):
    audiences = {1: range(12), 2: range(8, 20), 3: range(16, 29), 4: range(9)}
    assert rows_of(
        "merchant_audience_overlap",
        order_header=[
            make_order(customerid, customerid=customerid) for customerid in range(29)
        ],
        order_line=[
            make_order_line(n, n, merchantid=merchantid)
            for merchantid, customerids in audiences.items()
            for n in customerids
        ],
    ) == [(1, 2, 12, 12, 4, 0.2)]
