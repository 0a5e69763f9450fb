"""Task count scales with the number of order lines, while task size and results stay the same."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_spec,
    executed_plan,
    expect_small_tasks,
    make_order_line,
    make_order,
    make_outlet,
    collect_sorted_rows,
)
from vouchermart.operators import sizing
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.plans.jobs import load_table
from vouchermart.plans.loads import LOADS, get_reporting_table
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.reports import REPORTS
from vouchermart.revenue.breakdowns import city_category_revenue_rollup
from vouchermart.sources import Sources

BUCKETED_TABLES = [
    "transaction_headerlinebom",
    "transaction_headerline",
]
LINE_REPORTS = [
    "city_category_revenue_rollup",
    "voucher_cost_allocation",
    "outlet_day_sales",
    "merchant_revenue_concentration",
    "chain_account_revenue",
    "merchant_trailing_billing",
    "rating_band_sales",
    "voucher_ledger",
    "top_deals_per_city",
    "deal_type_voucher_outcomes",
    "sales_outside_live_days",
    "payment_fanout_overcount",
]


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = spark.range(count)
    joined = KeyGroups.of(df, "id").distinct().join(df.groupBy("id").count()).rows()
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == count
    assert max(row["count"] for row in partition_sizes) < 1200


def test_join_with_aggregated_lookup_preserves_partition_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = spark.range(20_000).selectExpr("id % 5000 AS key")
    joined = KeyGroups.of(df, "key").join(df.groupBy("key").count()).rows()
    assert joined.selectExpr("spark_partition_id()").distinct().count() == 20


def test_small_input_defers_to_adaptive_execution(spark):
    assert sizing.estimate_task_count(spark.range(1000)) is None


@pytest.mark.parametrize("name", LINE_REPORTS)
def test_report_matches_spec_with_small_tasks(spark, messy_dir, large_data_plans, name):
    with expect_small_tasks(messy_dir):
        assert_matches_spec(REPORTS[name](spark, messy_dir), name, messy_dir)


def test_rollup_counts_order_once_per_level_without_count_distinct(spark, sources_of):
    sales = [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 3, 1), (1, 3, 2), (2, 1, 1)]
    source_dir = sources_of(
        order_header=[make_order(1), make_order(2)],
        order_line=[
            make_order_line(o, n, merchantid=m, dealid=d)
            for n, (o, m, d) in enumerate(sales)
        ],
        merchant=[make_outlet(1), make_outlet(2)],
        deal=[{"_id": 1, "categoryid": "food"}],
    )
    rollup = city_category_revenue_rollup(spark, source_dir)
    march = date(2024, 3, 1)
    assert collect_sorted_rows(rollup.drop("gb", "gr")) == [
        (0, None, None, None, 6, 2),
        (1, march, None, None, 6, 2),
        (2, march, None, None, 2, 1),
        (2, march, "Northtown", None, 4, 2),
        (3, march, None, None, 1, 1),
        (3, march, None, "food", 1, 1),
        (3, march, "Northtown", None, 1, 1),
        (3, march, "Northtown", "food", 3, 2),
    ]
    assert "count(distinct" not in executed_plan(rollup)


@pytest.mark.parametrize("name", BUCKETED_TABLES)
def test_table_has_one_bucket_and_one_file_per_task(spark, messy_dir, target_dir, name):
    with expect_small_tasks(messy_dir):
        loaded = load_table(spark, messy_dir, name, target_dir)
    assert_matches_spec(loaded, name, messy_dir)
    num_buckets = get_reporting_table(spark, target_dir, name).contents.buckets
    assert (
        len(loaded.inputFiles()) == num_buckets > sizing.get_shuffle_partitions(loaded)
    )


def test_downstream_loads_reuse_buckets_without_shuffling_vouchers(
    spark, messy_dir, target_dir
):
    refresh = RefreshAttempt(Sources(spark, messy_dir), target_dir)
    with expect_small_tasks(messy_dir):
        refresh.run(["transaction"])
    assert_matches_spec(
        refresh.tables["transaction_final"].read(), "transaction_final", messy_dir
    )
    (num_buckets,) = {refresh.tables[name].contents.buckets for name in BUCKETED_TABLES}
    for name in ("transaction_headerlinebom", "transaction_final"):
        plan = executed_plan(LOADS[name].plan(*map(refresh._input, LOADS[name].inputs)))
        assert f"SelectedBucketsCount: {num_buckets} out of {num_buckets}" in plan
        # Both exchanges are on the lookup side: one to aggregate, one to match the bucketing.
        assert plan.count("Exchange") == 2
