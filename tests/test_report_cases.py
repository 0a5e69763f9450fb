"""Hand-written test cases for report boundary conditions and business rules."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

from tests.support import (
    edit_distance,
    make_order_line,
    make_mapping,
    make_order,
    make_outlet,
    query_rows,
    make_outlet_report,
    collect_sorted_rows,
)
from vouchermart.audits.source_quality import mapping_id_repairs
from vouchermart.audits.volumes import source_volume_audit
from vouchermart.customers.loyalty import customer_rfm_scores
from vouchermart.customers.promotions import promo_reuse_bursts
from vouchermart.finance.ledger import voucher_ledger
from vouchermart.finance.settlement import merchant_settlement_statement
from vouchermart.merchants.identity import (
    merchant_duplicate_candidates,
    merchant_ownership_groups,
)
from vouchermart.payments.recovery import unpaid_order_recovery
from vouchermart.revenue.merchant_sales import merchant_revenue_concentration


def test_ledger_deduplicates_vouchers_and_costs(spark, sources_of):
    input_dir = sources_of(
        order_header=[make_order(1, totalprice=3000, payable=2900)] * 2
        + [make_order(2, ispaid="f")],
        order_line=[
            *(
                make_order_line(1, 10, status=14),
                make_order_line(1, 10, cashbackamount=5),
            ),
            *(make_order_line(1, 11), make_order_line(1, 11, status=16)),
            *(make_order_line(1, 12), make_order_line(1, 12)),
            make_order_line(2, 20),
        ],
    )
    assert collect_sorted_rows(
        voucher_ledger(spark, input_dir), "orderlineid", "promo_share", "net_revenue"
    ) == [
        (10, Decimal("0.34"), Decimal("0.61")),
        (11, Decimal("0.33"), Decimal(0)),
        (12, Decimal("0.33"), Decimal("0.67")),
    ]


def test_prepaid_vouchers_are_due_on_sale_and_others_on_redemption(spark, sources_of):
    prepaid, postpaid, unknown = 1, 2, 3
    march_vouchers = [
        (prepaid, 14),
        (prepaid, 16),
        (postpaid, 14),
        (postpaid, 15),
        (unknown, 14),
    ]
    lines = [
        make_order_line(1, n, dealid=dealid, status=status)
        for n, (dealid, status) in enumerate(march_vouchers)
    ]
    input_dir = sources_of(
        order_header=[make_order(1), make_order(2, "2024-04-01")],
        order_line=[*lines, make_order_line(2, 9)],
        order_bom=[{"orderid": 1, "cashbackamount": 250}],
        deal=[
            {"_id": prepaid},
            {"_id": postpaid, "units": [{}, {"contracttype": "PAL"}]},
        ],
    )
    statement_df = merchant_settlement_statement(spark, input_dir)
    columns = [
        "order_month",
        "reversed_value",
        "held_value",
        "due_value",
        "owed",
        "owed_to_date",
    ]
    assert collect_sorted_rows(statement_df, *columns) == [
        (date(2024, 3, 1), 10, 20, 20, 17, 17),
        (date(2024, 4, 1), 0, 0, 10, 9, 26),
    ]


def test_volume_audit_detects_single_feed_outage(spark, sources_of):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(6)]
    orderids = range(30 * len(mondays))
    input_dir = sources_of(
        order_header=[
            make_order(orderid, str(mondays[orderid // 30])) for orderid in orderids
        ],
        order_bom=[{"orderid": orderid} for orderid in orderids[:125]],
    )
    findings_df = source_volume_audit(spark, input_dir, as_of=mondays[-1]).dropna()
    assert collect_sorted_rows(
        findings_df, "table_name", "activity_date", "finding"
    ) == [
        ("order_bom", mondays[4], "LOW"),
        ("order_bom", mondays[5], "MISSING"),
    ]


def test_volume_audit_flags_exact_date_range_of_long_outage(spark, sources_of):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(120)]
    outage_days = days[31:73]
    reports = [
        make_outlet_report(str(day), n)
        for day in days
        if day not in outage_days
        for n in range(25)
    ]
    audit_df = source_volume_audit(
        spark, sources_of(outlets_open_with_deals=reports), as_of=days[-1]
    )
    expected = [(day, "MISSING" if day in outage_days else None) for day in days]
    assert collect_sorted_rows(audit_df, "activity_date", "finding") == expected


def test_volume_audit_does_not_flag_dependent_feeds_for_missing_headers(
    spark, sources_of
):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(4)]
    input_dir = sources_of(
        order_header=[
            make_order(orderid, str(mondays[orderid // 30])) for orderid in range(90)
        ],
        order_line=[make_order_line(orderid, orderid) for orderid in range(120)],
    )
    findings_df = source_volume_audit(spark, input_dir, as_of=mondays[-1]).dropna()
    assert collect_sorted_rows(findings_df, "table_name", "activity_date") == [
        ("order_header", mondays[3])
    ]


def test_long_merchant_names_are_compared_without_truncation(spark, sources_of):
    base_name = "".join(random.Random(1).choices("abcé", k=40_000))
    one_edit_name = f"{base_name[:20_000]}x{base_name[20_000:]}"
    names = [base_name, one_edit_name, f"y{base_name[1:-1]}", f"z{one_edit_name}z"]
    input_dir = sources_of(
        merchant=[
            make_outlet(merchantid, name) for merchantid, name in enumerate(names)
        ]
    )
    pairs_df = merchant_duplicate_candidates(spark, input_dir).drop("city")
    assert collect_sorted_rows(pairs_df) == [(0, 1, 1), (0, 2, 2), (1, 3, 2)]


def test_id_repairs_only_strip_spaces_and_leading_zeros(spark, sources_of):
    input_dir = sources_of(
        merchant=[make_outlet(7)],
        deal_mapping=[
            make_mapping(1, ["7", " 7", " 7", "007", "08", "7.0", "+7", "7x", ""])
        ],
    )
    assert collect_sorted_rows(mapping_id_repairs(spark, input_dir)) == [
        ("merchant", " 7", 7, 2),
        ("merchant", "007", 7, 1),
    ]


def test_recovery_requires_strictly_later_paid_order_within_24_hours(spark, sources_of):
    input_dir = sources_of(
        order_header=[
            make_order(1, "2024-03-01 11:59:59.999", ispaid="f"),
            make_order(2, "2024-03-01 12:00", ispaid="f"),
            make_order(3, "2024-03-02 12:00", ispaid="f"),
            make_order(5, "2024-03-02 12:00"),
            make_order(4, "2024-03-02 12:00"),
        ]
    )
    recoveries_df = unpaid_order_recovery(spark, input_dir)
    assert collect_sorted_rows(recoveries_df, "orderid", "recovered_by") == [
        (1, None),
        (2, 4),
        (3, None),
    ]


def test_promo_burst_window_includes_timestamp_ties_and_excludes_lower_bound(
    spark, sources_of
):
    timestamps = [
        "2024-03-01 12:00",
        "2024-03-01 12:00:00.001",
        "2024-03-02 12:00",
        "2024-03-02 12:00",
    ]
    paid_orders = [
        make_order(orderid, ts, promocode=" save")
        for orderid, ts in enumerate(timestamps)
    ]
    unpaid_order = make_order(9, timestamps[0], promocode="SAVE", ispaid="f")
    bursts_df = promo_reuse_bursts(
        spark, sources_of(order_header=[*paid_orders, *paid_orders, unpaid_order])
    )
    assert collect_sorted_rows(bursts_df, "orderid", "uses_24h") == [(2, 3), (3, 3)]


def test_revenue_tiers_end_at_exact_cumulative_share_thresholds(spark, sources_of):
    lines = [
        make_order_line(1, n, merchantid=n, flatcommission=revenue)
        for n, revenue in enumerate([80, 15, 5, 0])
    ]
    input_dir = sources_of(order_header=[make_order(1)], order_line=lines)
    assert collect_sorted_rows(
        merchant_revenue_concentration(spark, input_dir), "tier"
    ) == [("A",), ("B",), ("C",)]


def test_rfm_assigns_equal_scores_to_ties(spark, sources_of):
    orders = [
        make_order(n, customerid=n, payable=spend)
        for n, spend in enumerate([1, 5, 5, 5, 9])
    ]
    scores_df = customer_rfm_scores(spark, sources_of(order_header=orders))
    assert collect_sorted_rows(scores_df, "m_score", "f_score") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 1),
        (5, 1),
    ]


def test_ownership_groups_link_only_known_merchants_by_owner_type_and_id(
    spark, sources_of
):
    input_dir = sources_of(
        merchant=[make_outlet(merchantid) for merchantid in (1, 2, 3, 4, 5)],
        deal_mapping=[
            make_mapping(10, [1, 2, 99], chains=["x"]),
            make_mapping(11, [2, 3], accounts=["y"]),
            make_mapping(12, [4, 99], accounts=["x"]),
        ],
    )
    groups = collect_sorted_rows(merchant_ownership_groups(spark, input_dir))
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_duplicate_candidates_match_brute_force_comparison(spark, source_dir):
    query = "SELECT DISTINCT merchantid, redemptionaddress.citytown, name FROM merchant"
    merchants = [
        (merchantid, *((field or "").strip(" ").lower() for field in fields))
        for merchantid, *fields in query_rows(source_dir, query)
    ]
    assert collect_sorted_rows(merchant_duplicate_candidates(spark, source_dir)) == [
        (id_a, id_b, city_a, distance)
        for (id_a, city_a, name_a), (id_b, city_b, name_b) in combinations(merchants, 2)
        if city_a and city_a == city_b and name_a and name_b
        if abs(len(name_a) - len(name_b)) <= 2
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]
