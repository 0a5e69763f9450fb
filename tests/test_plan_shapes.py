"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import executed_plan, make_order_line, make_order, make_payment
from vouchermart.operators import key_groups
from vouchermart.plans import merchants, transactions
from vouchermart.plans.loads import LOADS, build_from_sources
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.revenue.deals import top_deals_per_city
from vouchermart.revenue.vouchers import unredeemed_voucher_aging
from vouchermart.sources import Sources


@pytest.fixture(autouse=True)
def full_plans_without_broadcast_by_size(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )


@pytest.fixture
def sources(spark, messy_dir):
    return Sources(spark, messy_dir)


def pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("transaction_headerline", 2),
        ("transaction_headerlinebom", 3),
        ("transaction_cash", 1),
        ("transaction_final", 4),
        ("rating_source_zt", 1),
    ],
)
def test_table_shuffles_each_source_once(sources, name, shuffles):
    assert (
        executed_plan(build_from_sources(sources, name)).count("Exchange") == shuffles
    )


@pytest.mark.parametrize("name", [name for name in LOADS if name.endswith("_final")])
def test_final_plan_has_no_cross_join_single_partition_broadcast_or_python_udf(
    sources, name
):
    plan = executed_plan(build_from_sources(sources, name))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Broadcast|Python", plan
    )


def test_refresh_shuffles_vouchers_and_detects_hot_keys_only_once(
    sources, target_dir, monkeypatch
):
    checked_keys = []
    monkeypatch.setattr(
        key_groups, "_hot_keys", lambda df, key: checked_keys.append(key) or []
    )
    refresh = RefreshAttempt(sources, target_dir)
    refresh.run(["transaction"])
    assert checked_keys == ["orderid"]
    for name in ("transaction_headerlinebom", "transaction_final"):
        downstream_df = LOADS[name].plan(*map(refresh._input, LOADS[name].inputs))
        # Only the cashback or payments side of the join is shuffled.
        assert executed_plan(downstream_df).count("Exchange") == 1


def test_outcome_fan_out_for_many_hot_orders_is_spread_across_partitions(
    spark, sources_of, target_dir, monkeypatch
):
    monkeypatch.setattr(key_groups, "HOT_ROWS", 50)
    monkeypatch.setattr(key_groups, "MAX_HOT_KEYS", 1)
    source_dir = sources_of(
        order_header=[make_order(orderid) for orderid in range(4)],
        order_line=[make_order_line(voucher % 4, voucher) for voucher in range(4000)],
        payment_transaction=[
            make_payment(n % 4, paymentmode=n // 4) for n in range(16)
        ],
    )
    refresh = RefreshAttempt(Sources(spark, source_dir), target_dir)
    refresh.run(["transaction"])
    from_stored_df = transactions.vouchers_with_outcomes(
        *map(refresh._input, LOADS["transaction_final"].inputs)
    )
    for final_df in (
        from_stored_df,
        build_from_sources(refresh.sources, "transaction_final"),
    ):
        by_order_and_partition = final_df.select(
            "_orderid", spark_partition_id().alias("task")
        ).groupBy("_orderid", "task")
        row_counts = [row["count"] for row in by_order_and_partition.count().collect()]
        assert sum(row_counts) == 16_000 and max(row_counts) < 4000 / 5


def test_hot_order_read_from_bucketed_table_is_spread_across_partitions(
    spark, sources_of, target_dir, large_data_plans
):
    source_dir = sources_of(
        order_header=[make_order(1)],
        order_line=[make_order_line(1, n) for n in range(800)],
    )
    refresh = RefreshAttempt(Sources(spark, source_dir), target_dir)
    load = LOADS["transaction_headerlinebom"]
    refresh.run(["transaction"])
    billing_df = load.plan(*map(refresh._input, load.inputs))
    partition_counts = (
        billing_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 800 / 5


def test_payment_filters_are_pushed_down(sources):
    filters = pushed_filters(
        executed_plan(build_from_sources(sources, "transaction_cash"))
    )
    assert "EqualTo(transactiontype,2)" in filters
    assert "EqualTo(paymentflag,2)" in filters
    assert "Not(EqualTo(status,21))" in filters


def test_date_filter_is_pushed_down(spark, messy_dir):
    aging_df = unredeemed_voucher_aging(spark, messy_dir, date(2024, 3, 1))
    assert "LessThan(createdat," in pushed_filters(executed_plan(aging_df))


def test_external_ratings_scan_prunes_nested_voucher_columns(sources):
    plan = executed_plan(merchants.external_ratings(sources["ratings_and_reviews"]))
    assert "ReadSchema: struct<tomemberid:bigint,source:string,rating:int>" in plan


def test_top_deals_apply_window_group_limit_before_shuffle(spark, messy_dir):
    plan = executed_plan(top_deals_per_city(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
