"""Tests that a load's scans, aggregations and writes scale by task count, not task size."""

import re
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests.support import (
    assert_matches_spec,
    executed_plan,
    make_order_line,
    make_order,
    make_payment,
)
from vouchermart.operators import sizing
from vouchermart.plans import transactions
from vouchermart.plans.jobs import load_table
from vouchermart.plans.loads import LOADS, build_from_sources
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.sources import Sources
from vouchermart.storage import Table

ORDERS, TASK_ROWS = 1600, 100
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def many_orders(spark, sources_of, monkeypatch):
    """Return order sources that each need more than one task per shuffle partition."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    folder = sources_of(
        order_header=[make_order(n) for n in range(ORDERS)],
        order_line=[make_order_line(n // 2, n) for n in range(2 * ORDERS)],
        order_bom=[{"orderid": n, "cashbackamount": n} for n in range(ORDERS)],
        payment_transaction=[make_payment(n) for n in range(ORDERS)],
    )
    return Sources(spark, folder)


@pytest.fixture
def scan_tasks(spark, tmp_path, configure):
    """Return the scan partition ID for each of 12 files, which Spark counts as 4 MB each."""
    configure({"spark.sql.files.minPartitionNum": "1"})
    spark.range(12, numPartitions=12).write.parquet(path := str(tmp_path / "files"))
    return spark.read.parquet(path).select(spark_partition_id().alias("task"))


def test_headers_cashback_and_payments_are_repartitioned_by_row_count_before_aggregation(
    many_orders,
):
    final_df = build_from_sources(many_orders, "transaction_final")
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", executed_plan(final_df)
    )
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
    assert (
        min(int(num_partitions) for num_partitions, _ in shuffles)
        == ORDERS // TASK_ROWS
    )
    assert_matches_spec(final_df, "transaction_final", many_orders.folder)


def test_payment_outcomes_have_bounded_task_sizes(many_orders):
    outcomes_df = transactions.payment_outcomes(many_orders["payment_transaction"])
    partition_sizes = [
        row["count"]
        for row in outcomes_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ORDERS and max(partition_sizes) < 1.5 * TASK_ROWS


def test_refresh_matches_spec_with_skewed_headers_cashback_and_payments(
    spark, sources_of, target_dir, small_hot_keys, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    folder = sources_of(
        order_header=[make_order(n) for n in [*range(30), *[1] * 20]],
        order_line=[
            make_order_line(orderid, n)
            for n, orderid in enumerate([*range(32), *[2, 4] * 10])
        ],
        order_bom=[
            {"orderid": n, "cashbackamount": 7} for n in [*range(25), *[2] * 25]
        ],
        payment_transaction=[
            make_payment(
                orderid, transactiontype=1 + n % 2, paymentmode=n % 9, status=22 + n % 3
            )
            for n, orderid in enumerate([*range(28), *[3] * 20, *[None] * 10])
        ],
    )
    refresh = RefreshAttempt(Sources(spark, folder), target_dir)
    for outcome in refresh.run(["transaction"]):
        assert_matches_spec(
            refresh.tables[outcome.table_name].read(), outcome.table_name, folder
        )


@pytest.mark.parametrize(
    "name", ["transaction_headerline", "transaction_headerlinebom"]
)
def test_join_with_larger_lookup_preserves_voucher_bucketing(
    spark, sources_of, target_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    folder = sources_of(
        order_header=[make_order(n) for n in range(11 * TASK_ROWS)],
        order_line=[make_order_line(n, n) for n in range(TASK_ROWS)],
        order_bom=[{"orderid": n, "cashbackamount": n} for n in range(13 * TASK_ROWS)],
    )
    loaded_df = load_table(spark, folder, name, target_dir)
    assert len(loaded_df.inputFiles()) == sizing.get_shuffle_partitions(loaded_df)
    assert_matches_spec(loaded_df, name, folder)


@pytest.mark.parametrize(("chosen", "tasks"), [({}, 3), ({SCAN_BYTES: "24m"}, 2)])
def test_load_uses_small_scan_partitions_unless_session_overrides(
    spark, target_dir, scan_tasks, configure, chosen, tasks
):
    configure(chosen)
    table = Table(spark, target_dir)
    table.replace(scan_tasks)
    assert table.read().distinct().count() == tasks
    assert spark.conf.get(SCAN_BYTES, None) == chosen.get(SCAN_BYTES)


def test_scan_partition_size_applies_between_refresh_writes(
    spark, empty_dir, target_dir, scan_tasks, monkeypatch
):
    load = LOADS["transaction_final"]
    partition_ids = set()

    def capture_scan_partitions(*inputs):
        partition_ids.update(scan_tasks.collect())
        return load.plan(*inputs)

    monkeypatch.setitem(
        LOADS, "transaction_final", replace(load, plan=capture_scan_partitions)
    )
    RefreshAttempt(Sources(spark, empty_dir), target_dir).run(["transaction"])
    assert len(partition_ids) == 3 and spark.conf.get(SCAN_BYTES, None) is None


def test_skewed_date_partition_is_sorted_and_written_by_multiple_tasks(
    spark, target_dir, monkeypatch
):
    monkeypatch.setitem(sizing.TASK_SIZE_SETTINGS, SHUFFLE_BYTES, "16k")
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "id", "DATE '2024-03-01' AS day"
    )
    table = Table(spark, target_dir, "day")
    table.replace(df)
    assert len(table.read().inputFiles()) == 8
    table.replace_dates(["2024-03-01"], df)
    assert len(table.read().inputFiles()) == 8 and table.read().count() == 80_000


def test_failed_load_restores_session_config(spark, target_dir):
    failing_df = spark.range(1).filter(assert_true(col("id") > 0).isNull())
    with pytest.raises(SparkRuntimeException):
        Table(spark, target_dir).replace(failing_df)
    assert [spark.conf.get(key, None) for key in (SCAN_BYTES, SHUFFLE_BYTES)] == [
        None,
        None,
    ]
