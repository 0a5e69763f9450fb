"""Tests that task count, not task size, grows with listings, reports, payments and filter keys."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_spec,
    executed_plan,
    make_order_line,
    make_order,
    make_payment,
    make_outlet_report,
    collect_sorted_rows,
)
from vouchermart.maintenance.late_payments import find_changed_orders
from vouchermart.operators import sizing
from vouchermart.operators.joins import filter_by_keys
from vouchermart.operators.key_groups import aggregate_by_key
from vouchermart.plans.jobs import load_table
from vouchermart.plans.loads import build_from_sources
from vouchermart.plans.merchants import outlet_days
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.ratings.averages import rating_band_sales
from vouchermart.sources import Sources
from vouchermart.supply.demand import outlet_day_sales

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def count(spark):
    """Return a row count that needs more than one task per core or per shuffle partition."""
    return 2 * TASK_ROWS * max(8, spark.sparkContext.defaultParallelism)


@pytest.fixture
def listings_dir(sources_of, count):
    """Write listings with one report and one sale each; for half, both fall on the same day."""
    return sources_of(
        order_header=[make_order(n) for n in range(count)],
        order_line=[
            make_order_line(n, n, merchantid=n // 2, dealid=n) for n in range(count)
        ],
        outlets_open_with_deals=[
            make_outlet_report(f"2024-03-0{1 + n % 2}", n // 2, n) for n in range(count)
        ],
    )


def assert_task_sizes_bounded(df, expected_count):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < 1.5 * TASK_ROWS


def test_hot_key_aggregation_is_split_across_tasks(spark, large_data_plans, count):
    skewed_df = spark.range(count).selectExpr(
        "2 * id AS n", f"if(id < {3 * TASK_ROWS}, 0, id) AS key"
    )
    assert_task_sizes_bounded(
        aggregate_by_key(skewed_df, "key", lambda df: df.distinct()), count
    )


def test_outlet_day_sales_has_bounded_task_sizes(spark, listings_dir, count):
    daily_sales_df = outlet_day_sales(spark, listings_dir)
    assert_task_sizes_bounded(daily_sales_df, count * 3 // 2)
    assert_matches_spec(daily_sales_df, "outlet_day_sales", listings_dir)


def test_filter_by_many_keys_has_bounded_task_sizes(spark, configure, count):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (filtered_df,) = filter_by_keys([spark.range(count)], spark.range(1, count))
    assert_task_sizes_bounded(filtered_df, count - 1)


def test_filter_by_many_keys_keeps_each_row_once_with_duplicate_and_null_keys(
    spark, large_data_plans, count
):
    input_ids = [*range(count), *[2] * 20, *[3] * 20, 4, None]
    input_df = spark.createDataFrame([(key,) for key in input_ids], "id long")
    keys_df = spark.createDataFrame(
        [(key,) for key in [*range(0, count, 2), None] * 2], "id long"
    )
    (filtered_df,) = filter_by_keys([input_df], keys_df)
    assert collect_sorted_rows(filtered_df) == sorted(
        (key,) for key in input_ids if key is not None and key % 2 == 0
    )


def test_rating_band_sales_repartitions_by_listing_based_on_row_count(
    spark, listings_dir, count
):
    bands_df = rating_band_sales(spark, listings_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\), (\w+)", executed_plan(bands_df)
    )
    explicit_repartitions = [
        re.sub(r"#\w+", "", keys)
        for keys, origin in shuffles
        if origin.endswith("BY_NUM")
    ]
    assert f"merchantid, dealid, {2 * count // TASK_ROWS}" in explicit_repartitions
    assert not any(re.search("day|reporting_date", keys) for keys, _ in shuffles)
    assert_matches_spec(bands_df, "rating_band_sales", listings_dir)


def test_find_changed_orders_has_bounded_task_sizes(spark, sources_of, count):
    folder = sources_of(
        order_header=[make_order(n) for n in range(count)],
        order_line=[make_order_line(n // 2, n) for n in range(2 * count)],
        payment_transaction=[
            make_payment(0),
            *(make_payment(n, status=22) for n in range(1, count)),
        ],
    )
    stored_df = load_table(spark, folder, "transaction_final").withColumnRenamed(
        "_orderid", "orderid"
    )
    late_payments_dir = sources_of(
        payment_transaction=[make_payment(n) for n in range(count)]
    )
    late_payments_df = Sources(spark, late_payments_dir)["payment_transaction"]
    assert_task_sizes_bounded(
        find_changed_orders(
            stored_df, late_payments_df, late_payments_df.select("orderid")
        ),
        count - 1,
    )


@pytest.mark.parametrize("name", ["transaction_cash", "transaction_credit"])
def test_payment_deduplication_has_bounded_task_sizes(spark, sources_of, count, name):
    payments = [make_payment(n // 2, transactiontype=1 + n % 2) for n in range(count)]
    sources = Sources(spark, sources_of(payment_transaction=payments * 2))
    assert_task_sizes_bounded(build_from_sources(sources, name), count // 2)


def test_outlet_report_deduplication_has_bounded_task_sizes(spark, listings_dir, count):
    reports_df = Sources(spark, listings_dir)["outlets_open_with_deals"]
    assert_task_sizes_bounded(outlet_days(reports_df.union(reports_df)), count)


def test_rated_outlet_days_match_spec_with_small_tasks(
    spark, messy_dir, large_data_plans, monkeypatch, count
):
    reports_df = Sources(spark, messy_dir)["outlets_open_with_deals"]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", reports_df.count() * TASK_ROWS / count)
    assert_matches_spec(
        load_table(spark, messy_dir, "merchant_part2"), "merchant_part2", messy_dir
    )


def test_transaction_job_output_matches_spec_with_small_tasks(
    spark, messy_dir, target_dir, small_hot_keys, monkeypatch, count
):
    refresh = RefreshAttempt(Sources(spark, messy_dir), target_dir)
    payments_df = refresh.sources["payment_transaction"]
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", payments_df.count() * TASK_ROWS / count
    )
    refresh.run(["transaction"])
    for name in ("transaction_cash", "transaction_credit", "transaction_final"):
        assert_matches_spec(refresh.tables[name].read(), name, messy_dir)
    cash_df = refresh.tables["transaction_cash"].read()
    assert len(cash_df.inputFiles()) > sizing.get_shuffle_partitions(cash_df)
